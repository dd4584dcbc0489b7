"""Streaming ingestion of landed report files."""

from pyspark.sql import DataFrame, SparkSession

from basketline.plans.sync.loading import BAD_LINES
from basketline.plans.sync.reports import WEB_ANALYTICS
from basketline.sources.landed import (
    bad_lines,
    filter_files_by_prefix,
    filter_valid_lines,
)
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables
from basketline.streaming.runner import run_available_batches

WEB_LINES = Table(
    "web_lines",
    """account_id bigint, file_path string, line_no int, event_date date, channel string,
    sessions bigint""",
)


def _append_lines(store: Store, lines: DataFrame) -> None:
    store.append(BAD_LINES, bad_lines(lines))
    store.append(WEB_LINES, filter_valid_lines(lines))


def stream_landed_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the lines of each web analytics file exactly once, and quarantine invalid lines."""
    landed_files = Tables(spark, data_dir).stream("landed_files", files_per_batch)
    lines = WEB_ANALYTICS.read(
        filter_files_by_prefix(landed_files, WEB_ANALYTICS.prefix)
    )
    return run_available_batches("landed_reports", lines, target, _append_lines).read(
        WEB_LINES
    )
