"""Phone support reports: service levels and missed call follow-ups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline.clock import DAY
from basketline.functions.contacts import extract_phone_digits
from basketline.operators.nearest import asof_join_forward
from basketline.scratch import materialize
from basketline.sources.endpoints import CALLS
from basketline.sources.pages import get_latest_records
from basketline.sources.tables import Tables

WAIT_PERCENTILE = 90
FOLLOWUP_WINDOW = DAY


def call_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound call volume, answer rate, and mean and p90 wait time by day and phone line.

    The percentile is exact. It is computed from a histogram of wait times in seconds, which avoids
    sorting all of a busy line's calls in one partition.
    """
    endpoint = CALLS.only("direction", "started_at", "answered_at", "number")
    wait_histogram = (
        get_latest_records(Tables(spark, data_dir)["api_pages"], endpoint)
        .filter((F.col("direction") == "inbound") & F.col("started_at").isNotNull())
        .groupBy(
            F.to_date("started_at").alias("call_date"),
            F.get_json_object("number", "$.id").try_cast("bigint").alias("line_id"),
            (F.unix_seconds("answered_at") - F.unix_seconds("started_at")).alias(
                "wait"
            ),
        )
        .agg(F.count("*").alias("calls"), F.count("answered_at").alias("answered"))
    )
    line_day_window = Window.partitionBy("call_date", "line_id")
    cumulative_answered = F.sum("answered").over(line_day_window.orderBy("wait"))
    total_answered = F.sum("answered").over(line_day_window)
    reaches_percentile = cumulative_answered * 100 >= total_answered * WAIT_PERCENTILE
    total_wait = F.sum(F.col("wait") * F.col("answered"))
    return (
        wait_histogram.withColumn(
            "long_wait", F.when(reaches_percentile, F.col("wait"))
        )
        .groupBy("call_date", "line_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("answered").alias("answered"),
            (F.sum("answered") / F.sum("calls")).alias("answer_rate"),
            F.try_divide(total_wait, F.sum("answered")).alias("avg_wait"),
            F.min("long_wait").alias(f"p{WAIT_PERCENTILE}_wait"),
        )
    )


def missed_call_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each missed inbound call to the next answered call with that number within a day."""
    endpoint = CALLS.only("direction", "started_at", "answered_at", "raw_digits")
    calls = materialize(
        get_latest_records(Tables(spark, data_dir)["api_pages"], endpoint)
        .select(
            "id",
            "direction",
            extract_phone_digits("raw_digits").alias("phone"),
            F.unix_seconds("started_at").alias("second"),
            F.isnotnull("answered_at").alias("answered"),
        )
        .dropna(subset=["phone", "second"])
    )
    missed_calls = calls.filter((F.col("direction") == "inbound") & ~F.col("answered"))
    answered_calls = calls.filter("answered").withColumn(
        "match", F.struct("id", "direction", "second")
    )
    return asof_join_forward(
        missed_calls, answered_calls, ["phone"], FOLLOWUP_WINDOW
    ).select(
        F.col("id").alias("call_id"),
        "phone",
        F.timestamp_seconds("second").alias("missed_at"),
        F.col("match.id").alias("followup_id"),
        F.col("match.direction").alias("followup_direction"),
        (F.col("match.second") - F.col("second")).alias("seconds_to_followup"),
    )
