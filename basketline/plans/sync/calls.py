"""Incremental sync and backfill of phone calls."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, to_epoch_seconds
from basketline.functions.amounts import total
from basketline.operators.merge import upsert
from basketline.plans.sync.loading import Sync, run_syncs
from basketline.scratch import new_scratch_path
from basketline.sources import endpoints
from basketline.sources.delimited import (
    STAGING_SEPARATOR,
    read_delimited,
    write_delimited,
)
from basketline.sources.pages import Extract, get_latest_records
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

CALLS = Table(
    "calls",
    """id bigint, direct_link string, direction string, status string, missed_call_reason string,
    started_at timestamp, answered_at timestamp, ended_at timestamp, duration int,
    voicemail string, recording string, asset string, raw_digits string, user string,
    contact string, archived boolean, assigned_to string, tags string, transferred_to string,
    teams string, cost string, comments string, number string""",
    partition="trunc(started_at, 'month')",
)
LOOKBACK_DAYS = 1
# The day on which the phone system went live.
CALL_HISTORY_START = datetime(2021, 2, 1, tzinfo=UTC)


def merge_calls(store: Store, extract: Extract) -> None:
    """Upsert each run's recent calls, rewriting only the monthly partitions with replaced rows."""
    batch = extract.recent_records("started_at", LOOKBACK_DAYS)
    stale_rows = store.read_matching(CALLS, batch, "id")
    store.rewrite(CALLS, stale_rows, lambda existing: upsert(existing, batch, ["id"]))


CALL_SYNC = Sync(endpoints.CALLS, merge_calls, (CALLS,))


def sync_calls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the calls table, upserting each poll's calls with a one-day lookback."""
    return run_syncs(Store(spark, target), data_dir, CALL_SYNC).read(CALLS)


def backfill_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = CALL_HISTORY_START,
    as_of: datetime = DEFAULT_AS_OF,
    slice_days: int = 7,
) -> DataFrame:
    """Write the latest version of every call to staging files, partitioned by time slice.

    Partitions are named ``slice=yyyyMMdd`` and cover consecutive ``slice_days`` intervals from
    ``start``, up to the last one that begins before ``as_of``. A rerun overwrites them. Returns a
    per-slice summary computed by reading the files back.
    """
    start_epoch = to_epoch_seconds(start)
    slice_seconds = slice_days * DAY
    call_epoch = F.unix_seconds("started_at")
    slice_start = call_epoch - F.pmod(call_epoch - start_epoch, F.lit(slice_seconds))
    sliced_calls = (
        CALLS.conform(
            get_latest_records(Tables(spark, data_dir)["api_pages"], endpoints.CALLS)
        )
        .filter((slice_start >= start_epoch) & (slice_start < to_epoch_seconds(as_of)))
        .withColumn(
            "slice", F.date_format(F.timestamp_seconds(slice_start), "yyyyMMdd")
        )
    )
    path = f"{target or new_scratch_path(spark, 'staging')}/call_slices"
    write_delimited(
        sliced_calls.hint("rebalance", "slice"),
        path,
        STAGING_SEPARATOR,
        partition_by=["slice"],
    )
    return (
        read_delimited(spark, path, sliced_calls.schema, STAGING_SEPARATOR)
        .groupBy("slice")
        .agg(
            F.count("*").alias("calls"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
            total("duration").alias("total_duration"),
        )
    )
