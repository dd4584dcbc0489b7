"""Completeness checks for email event polling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_false, coalesce_zero
from basketline.operators.runs import RUN_COLUMN
from basketline.plans.sync.campaign_details import load_campaign_details
from basketline.plans.sync.emails import (
    POLLED_EVENT_KEY,
    poll_cursors,
    sync_email_marketing,
)
from basketline.sources.tables import Tables

# Event types that the email service keeps counters for, keyed by the lowercase type name.
COUNTER_EVENT_TYPES = (
    "SENT",
    "DELIVERED",
    "BOUNCE",
    "OPEN",
    "CLICK",
    "UNSUBSCRIBE",
    "SPAMREPORT",
)


def email_poll_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's cursor and its counts of already seen, late-arriving and new events."""
    polled_events = Tables(spark, data_dir)["email_events"]
    cursors = poll_cursors(polled_events)
    is_known = F.col(RUN_COLUMN) > F.array_min("runs")
    is_late = coalesce_false(F.col("created") < F.col("cursor_millis"))
    event_counts = (
        polled_events.dropna(subset=POLLED_EVENT_KEY)
        .groupBy(*POLLED_EVENT_KEY)
        .agg(F.collect_set(RUN_COLUMN).alias("runs"))
        .withColumn(RUN_COLUMN, F.explode("runs"))
        .join(cursors, RUN_COLUMN)
        .groupBy(RUN_COLUMN)
        .agg(
            F.count_if(is_known).alias("known_events"),
            F.count_if(~is_known & is_late).alias("missed_events"),
            F.count_if(~is_known & ~is_late).alias("new_events"),
        )
    )
    polls = cursors.join(
        polled_events.groupBy(RUN_COLUMN).agg(F.count("*").alias("row_count")),
        RUN_COLUMN,
    )
    return polls.join(event_counts, RUN_COLUMN, "left").fillna(
        0, event_counts.drop(RUN_COLUMN).columns
    )


def campaign_counter_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return mismatches between service counters and stored events per campaign and event type.

    The email tables in ``target`` are synced first. ``stored`` counts distinct (timestamp,
    recipient) pairs up to the time the ``reported`` counter was fetched. ``missing`` is the
    difference, and is negative if more events are stored than reported.
    """
    details = load_campaign_details(spark, data_dir, target).dropna(subset="counters")
    join_keys = ["email_campaign_id", "type"]
    stored_counts = (
        sync_email_marketing(spark, data_dir, target)
        .filter(F.col("type").isin(*COUNTER_EVENT_TYPES))
        .join(details.select("email_campaign_id", "details_at"), "email_campaign_id")
        .filter(F.col("created") <= F.col("details_at"))
        .groupBy(*join_keys)
        .agg(F.count_distinct("created", "recipient").alias("stored"))
    )

    def extract_counter(event_type: str) -> Column:
        reported_count = coalesce_zero(F.col("tallies")[event_type.lower()])
        return F.struct(
            F.lit(event_type).alias("type"), reported_count.alias("reported")
        )

    return (
        details.withColumn("tallies", F.from_json("counters", "map<string, bigint>"))
        .select(
            "email_campaign_id",
            F.inline(F.array(*map(extract_counter, COUNTER_EVENT_TYPES))),
        )
        .join(stored_counts, join_keys, "left")
        .withColumn("stored", coalesce_zero("stored"))
        .withColumn("missing", F.col("reported") - F.col("stored"))
        .filter(F.col("missing") != 0)
    )
