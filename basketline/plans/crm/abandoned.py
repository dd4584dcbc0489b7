"""Abandoned-cart feed, which supplies the content for reminder emails."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, HOUR, cutoff
from basketline.functions.text import build_image_url
from basketline.operators.joins import (
    broadcast_if_small,
    prune_below_min_key,
    force_shuffle_join,
)
from basketline.operators.ranking import (
    latest_per_key,
    nulls_greatest_fields,
    rank_per_group,
    top_k_per_group,
)
from basketline.plans.crm.modes import Mode, changed_since
from basketline.scratch import materialize, materialize_selection
from basketline.sources.tables import Tables

PICTURE_BASE_URL = "https://img.example/products/"
MAX_DISPLAYED_LINES = 8
DISPLAYED_FIELDS = ("name", "picture", "total_price", "quantity")
RECENT_DAYS = 10

_CART_COLUMNS = ("cart_id", "user_id", "status", "last_update", "date_started")


def _line_recency_key() -> Column:
    return F.struct(*nulls_greatest_fields("date_changed"), "line_id")


def _get_cutoff(as_of: datetime, mode: Mode) -> int:
    return cutoff(as_of, DAY if mode is Mode.INCREMENTAL else 2 * DAY, HOUR)


def get_lines_with_pictures(tables: Tables, since: int, picture_base: str) -> DataFrame:
    """Return line items with a picture record from carts updated at or after ``since`` (epoch seconds).

    Line items are the largest table and few rows qualify. If there are few recent carts, they are
    broadcast so that only their line items are shuffled.
    """
    updated_carts = tables.keyed("carts", "cart_id").filter(
        changed_since(since, "last_update")
    )
    recent_carts = materialize_selection(updated_carts.select(*_CART_COLUMNS))
    listings = (
        tables.keyed("shop_products", "product_shop_id")
        .dropna(subset="picture_id")
        .select("product_shop_id", F.col("product_name").alias("name"), "picture")
    )
    return materialize(
        prune_below_min_key(
            tables.keyed("cart_products", "line_id"), recent_carts, "cart_id"
        )
        .join(broadcast_if_small(recent_carts), "cart_id")
        .join(force_shuffle_join(listings), "product_shop_id")
        .withColumn("picture", build_image_url(picture_base, "picture"))
        .select(*_CART_COLUMNS, "line_id", "date_changed", *DISPLAYED_FIELDS)
    )


def abandoned_carts(
    tables: Tables, as_of: datetime, mode: Mode, picture_base: str = PICTURE_BASE_URL
) -> DataFrame:
    """Build the abandoned-cart feed with a lookback of one day in incremental mode, otherwise two.

    The cutoff can be applied before deduplicating by user, because an older cart never supersedes a
    newer one. The status filter must come after, because a newer cart of any status supersedes an
    open one.
    """
    lines = get_lines_with_pictures(tables, _get_cutoff(as_of, mode), picture_base)
    is_open = F.col("status") == "started"
    non_empty_carts = lines.groupBy(*_CART_COLUMNS).agg(
        F.count("*").alias("total_products")
    )
    latest_lines = (
        top_k_per_group(
            lines.filter(is_open),
            ["cart_id"],
            [_line_recency_key().desc()],
            MAX_DISPLAYED_LINES,
        )
        .groupBy("cart_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", *DISPLAYED_FIELDS))).alias(
                "lines"
            )
        )
    )
    display_cols = [
        F.get("lines", index)[field].alias(f"{field}_{index + 1}")
        for index in range(MAX_DISPLAYED_LINES)
        for field in DISPLAYED_FIELDS
    ]
    return (
        latest_per_key(
            non_empty_carts, ["user_id"], ["last_update", "total_products", "cart_id"]
        )
        .filter(is_open)
        .join(force_shuffle_join(tables.keyed("app_users", "user_id")), "user_id")
        .join(force_shuffle_join(latest_lines), "cart_id")
        .select(
            F.timestamp_seconds("last_update").alias("last_update"),
            F.timestamp_seconds("date_started").alias("date_started"),
            "user_id",
            "email",
            *display_cols,
            "total_products",
        )
    )


def abandoned_carts_per_mode(tables: Tables, as_of: datetime) -> dict[Mode, DataFrame]:
    """Build the abandoned-cart feed for each mode by filtering the one with the longest lookback."""
    full_feed = materialize(abandoned_carts(tables, as_of, Mode.ALL))
    return {
        mode: full_feed.filter(
            F.unix_seconds("last_update") >= _get_cutoff(as_of, mode)
        )
        for mode in Mode
    }


def abandoned_carts_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    picture_base: str = PICTURE_BASE_URL,
) -> DataFrame:
    """Build the CRM feed of customers whose latest cart is still open, with its eight latest products."""
    return abandoned_carts(Tables(spark, data_dir), as_of, Mode.ALL, picture_base)


def abandoned_carts_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    picture_base: str = PICTURE_BASE_URL,
) -> DataFrame:
    """Build the abandoned-cart feed for the default export: carts updated in the last 24 hours."""
    return abandoned_carts(
        Tables(spark, data_dir), as_of, Mode.INCREMENTAL, picture_base
    )


def recent_cart_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    picture_base: str = PICTURE_BASE_URL,
) -> DataFrame:
    """Rank line items with a picture in each cart updated in the last ten days, latest change first."""
    since = cutoff(as_of, RECENT_DAYS * DAY, DAY)
    lines = get_lines_with_pictures(Tables(spark, data_dir), since, picture_base)
    ranked = rank_per_group(
        lines, ["cart_id"], _line_recency_key(), "product_num", descending=True
    )
    return ranked.select(
        "line_id", "cart_id", F.col("product_num").cast("int"), *DISPLAYED_FIELDS
    )
