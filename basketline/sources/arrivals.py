"""Convert downloaded files into rows for the three landing tables.

Append each result to the input table with the same schema, where the jobs will pick it up.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import to_epoch_seconds
from basketline.operators.runs import RUN_COLUMN
from basketline.sources.endpoints import EMAIL_EVENTS
from basketline.sources.folders import qualify_path
from basketline.sources.pages import get_all_records


def _scan_files(spark: SparkSession, root: str, run_at: datetime) -> DataFrame:
    """Read all files in the subdirectories of ``root`` in parallel.

    Each row has the top-level ``folder``, the ``path`` within it, the run and the file's ``text``.
    """
    relative_path = F.col("path").substr(
        F.lit(len(qualify_path(spark, root)) + 2), F.length("path")
    )
    path_parts = F.split(relative_path, "/", 2)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select(
            path_parts[0].alias("folder"),
            F.get(path_parts, 1).alias("path"),
            F.timestamp_seconds(F.lit(to_epoch_seconds(run_at))).alias(RUN_COLUMN),
            _decode_utf8("content").alias("text"),
        )
        .dropna(subset="path")
    )


def _decode_utf8(column: str) -> Column:
    """Decode UTF-8 bytes and strip the byte order mark that spreadsheet exports start with."""
    return F.regexp_replace(
        F.make_valid_utf8(F.col(column).cast("string")), r"\A\x{FEFF}", ""
    )


def scan_report_folder(spark: SparkSession, root: str, run_at: datetime) -> DataFrame:
    """Read one run's ``<root>/<account id>/<file path>`` files as ``landed_files`` rows."""
    return _scan_files(spark, root, run_at).select(
        F.col("folder").cast("bigint").alias("account_id"),
        F.col("path").alias("file_path"),
        RUN_COLUMN,
        F.col("text").alias("file_text"),
    )


def scan_page_folder(spark: SparkSession, root: str, run_at: datetime) -> DataFrame:
    """Read one run's ``<root>/<endpoint>/<page id>.json`` files as ``api_pages`` rows."""
    return _scan_files(spark, root, run_at).select(
        F.substring_index("path", ".", 1).cast("bigint").alias("page_id"),
        F.col("folder").alias("endpoint"),
        RUN_COLUMN,
        F.col("text").alias("body"),
    )


def flatten_event_pages(pages: DataFrame) -> DataFrame:
    """Flatten the email service's event pages in ``pages`` into ``email_events`` rows."""
    return get_all_records(pages, EMAIL_EVENTS).select(
        "id",
        "created",
        "recipient",
        F.col("type").alias("event_type"),
        F.col("emailCampaignId").alias("email_campaign_id"),
        RUN_COLUMN,
    )
