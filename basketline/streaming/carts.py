"""Streaming jobs for carts and their line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import money_total, coalesce_zero
from basketline.operators.joins import anti_join
from basketline.operators.ranking import latest_per_key
from basketline.operators.sessions import merge_sessions
from basketline.plans.carts import charged_price, granted_discount, is_delivered
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables
from basketline.streaming.runner import run_available_batches

# Change log of customer totals. A customer's current row is the one with the highest order count.
SPEND_LOG = Table(
    "customer_spend_log",
    """user_id bigint, ors bigint, gmv decimal(18,2), first_delivered timestamp,
    last_delivered timestamp""",
)
CART_SESSIONS = Table(
    "cart_sessions",
    """cart_id bigint, session_start timestamp, session_end timestamp, lines bigint,
    total_price decimal(18,2)""",
    partition="trunc(session_start, 'month')",
)

SESSION_GAP_SECONDS = 1_800


def get_current_spend(store: Store) -> DataFrame:
    """Return the latest totals for each customer."""
    return latest_per_key(store.read(SPEND_LOG), ["user_id"], ["ors"])


def _update_spend(store: Store, totals: DataFrame) -> None:
    """Append the updated totals, and compact the log whenever it has doubled in size.

    This keeps the amortized cost proportional to the batch size rather than the table size.
    """
    store.append(SPEND_LOG, totals)
    row_count = store.progress.get("log_rows", 0) + totals.count()
    if row_count > 2 * store.progress.setdefault("compacted_rows", row_count):
        store.replace(SPEND_LOG, get_current_spend(store))
        row_count = store.progress["compacted_rows"] = store.read(SPEND_LOG).count()
    store.progress["log_rows"] = row_count


def stream_customer_spend(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's order count (``ors``) and lifetime value.

    Lifetime totals never expire, so there is no watermark; the state is one small row per buyer.
    """
    totals = (
        Tables(spark, data_dir)
        .stream("carts", files_per_batch)
        .filter(is_delivered() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("ors"),
            money_total(charged_price() - granted_discount()).alias("gmv"),
            F.timestamp_seconds(F.min("date_delivered")).alias("first_delivered"),
            F.timestamp_seconds(F.max("date_delivered")).alias("last_delivered"),
        )
    )
    store = run_available_batches(
        "customer_spend", totals, target, _update_spend, output_mode="update"
    )
    return get_current_spend(store)


def _merge_sessions(store: Store, changes: DataFrame) -> None:
    """Merge line item changes into stored cart sessions. A late change may bridge two sessions."""
    affected_sessions = store.read_matching(CART_SESSIONS, changes, "cart_id")
    stored_intervals = affected_sessions.withColumns(
        {"start": F.unix_seconds("session_start"), "end": F.unix_seconds("session_end")}
    )
    intervals = changes.unionByName(stored_intervals.select(*changes.columns))
    sessions = CART_SESSIONS.conform(
        merge_sessions(
            intervals, ["cart_id"], SESSION_GAP_SECONDS, ["lines", "total_price"]
        )
        .withColumn("session_start", F.timestamp_seconds("start"))
        .withColumn("session_end", F.timestamp_seconds("end"))
    )
    store.rewrite(
        CART_SESSIONS,
        affected_sessions,
        lambda stored_df: anti_join(stored_df, changes, ["cart_id"]).unionByName(
            sessions
        ),
    )


def stream_cart_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each cart's line item changes, splitting on gaps of more than 30 minutes.

    A session's end is when an abandoned-cart reminder is due. Unlike a watermarked session window,
    the table includes open sessions and accepts arbitrarily late data.
    """
    changes = (
        Tables(spark, data_dir)
        .stream("cart_products", files_per_batch)
        .dropna(subset=["cart_id", "date_changed"])
        .select(
            "cart_id",
            F.col("date_changed").alias("start"),
            F.col("date_changed").alias("end"),
            F.lit(1).alias("lines"),
            coalesce_zero("total_price").alias("total_price"),
        )
    )
    return run_available_batches(
        "cart_sessions", changes, target, _merge_sessions
    ).read(CART_SESSIONS)
