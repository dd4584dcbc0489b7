"""Streaming jobs for landed API pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_zero
from basketline.operators.joins import anti_join
from basketline.operators.ranking import latest_per_key
from basketline.operators.runs import get_run_times
from basketline.plans.sync import support, surveys
from basketline.plans.sync.loading import UNREADABLE_PAGES, Sync
from basketline.plans.sync.progress import Progress
from basketline.sources.endpoints import CALLS, SURVEY_RESPONSES
from basketline.sources.pages import FETCH_ORDER, parse_pages, explode_records
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables
from basketline.streaming.runner import run_available_batches

_CALL_STATE = CALLS.only(
    "direction",
    "status",
    "started_at",
    "answered_at",
    "ended_at",
    "duration",
    "archived",
    "tags",
)
_CALL_COLUMNS = """id bigint, direction string, status string, started_at timestamp,
    answered_at timestamp, ended_at timestamp, duration int, archived boolean, tags string,
    run_at timestamp, page_id bigint, record_no int"""

CURRENT_CALLS = Table(
    "current_calls", _CALL_COLUMNS, partition="trunc(started_at, 'month')"
)
CALLS_WITHOUT_ID = Table("calls_without_id", _CALL_COLUMNS)


def _upsert_calls(store: Store, parsed: DataFrame) -> None:
    records = explode_records(parsed, _CALL_STATE)
    store.append(UNREADABLE_PAGES, parsed.filter(F.isnull("records")))
    store.append(CALLS_WITHOUT_ID, records.filter(F.isnull("id")))

    batch = records.dropna(subset="id")
    existing_calls = store.read_matching(CURRENT_CALLS, batch, "id")
    latest_calls = latest_per_key(
        existing_calls.unionByName(batch), ["id"], FETCH_ORDER
    )
    store.rewrite(
        CURRENT_CALLS,
        existing_calls,
        lambda stored_df: anti_join(stored_df, batch, ["id"]).unionByName(latest_calls),
    )


def stream_upsert_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the most recently fetched record for each call, regardless of page arrival order."""
    pages = Tables(spark, data_dir).stream("api_pages", files_per_batch)
    store = run_available_batches(
        "upsert_calls", parse_pages(pages, _CALL_STATE), target, _upsert_calls
    )
    return store.read(CURRENT_CALLS).drop("page_id", "record_no")


def _run_streaming_sync(tables: Tables, target: str | None, sync: Sync) -> Store:
    """Apply a batch job's merge to an endpoint's runs as they arrive.

    These merges require complete runs in order, so each micro-batch reads all available files.
    If it has pages from a run that was already applied or passed, all landed pages are reprocessed.
    """

    def apply_runs(store: Store, pages: DataFrame) -> None:
        has_late_pages = Progress(store, sync.name).has_passed(get_run_times(pages))
        sync.apply(store, tables["api_pages"] if has_late_pages else pages)

    page_stream = tables.stream("api_pages").filter(
        F.col("endpoint") == sync.endpoint.name
    )
    return run_available_batches(f"merge_{sync.name}", page_stream, target, apply_runs)


def stream_survey_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain survey responses and their change log from a stream of extracts.

    Returns each response's stored state and its number of change log rows.
    """
    store = _run_streaming_sync(Tables(spark, data_dir), target, surveys.RESPONSE_SYNC)
    key_cols = list(SURVEY_RESPONSES.key)
    change_counts = (
        store.read(surveys.CHANGES)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("changes"))
    )
    return (
        store.read(surveys.RESPONSES)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("stored_rows"),
            F.max("score").alias("score"),
            F.max("updated_at").alias("updated_at"),
        )
        .join(change_counts, key_cols, "left")
        .withColumn("changes", coalesce_zero("changes"))
    )


def compute_backlog_changes(snapshots: DataFrame) -> DataFrame:
    """Count open conversations per snapshot, and those entered or cleared since the prior one."""
    snapshot_dates = snapshots.agg(F.collect_set("active_date")).scalar()
    next_snapshot_date = F.array_min(
        F.filter("days", lambda day: day > F.col("active_date"))
    )
    # Each row counts as open on its own snapshot date and as previously open on the next one.
    date_entries = F.array(
        F.struct("active_date", F.lit(True).alias("own_day")),
        F.struct(
            next_snapshot_date.alias("active_date"), F.lit(False).alias("own_day")
        ),
    )
    has_id = F.col("id").isNotNull()
    is_open = F.col("is_open") & has_id
    was_open = F.col("was_open") & has_id
    return (
        snapshots.withColumn("days", snapshot_dates)
        .select("id", F.inline(date_entries))
        .dropna(subset="active_date")
        .groupBy("active_date", "id")
        .agg(
            F.bool_or("own_day").alias("is_open"),
            F.bool_or(~F.col("own_day")).alias("was_open"),
        )
        .groupBy("active_date")
        .agg(
            F.count_if(is_open).alias("open_conversations"),
            F.count_if(is_open & ~was_open).alias("entered"),
            F.count_if(was_open & ~is_open).alias("cleared"),
        )
    )


def stream_support_backlog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain conversations and backlog snapshots from streamed polls; return backlog changes."""
    store = _run_streaming_sync(
        Tables(spark, data_dir), target, support.CONVERSATION_SYNC
    )
    return compute_backlog_changes(store.read(support.BACKLOG))
