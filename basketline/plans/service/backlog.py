"""Support desk reports: backlog age and conversation status history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, to_epoch_seconds
from basketline.operators.ranking import latest_per_key, rank_per_group
from basketline.plans.sync import support
from basketline.scratch import materialize
from basketline.sources import endpoints
from basketline.sources.pages import FETCH_ORDER, Extract, get_all_records
from basketline.sources.tables import Tables


def support_backlog_age(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize open conversations and customer wait times by mailbox and status."""
    pages = Tables(spark, data_dir)["api_pages"]
    mailbox_names = (
        support.get_latest_mailboxes(
            support.MAILBOXES.empty(spark), Extract.of(pages, endpoints.MAILBOXES)
        )
        .groupBy(F.col("id").alias("mailbox_id"))
        .agg(F.min("name").alias("mailbox_name"))
    )
    wait_seconds = to_epoch_seconds(as_of) - F.unix_seconds("waiting_since")
    backlog = (
        support.get_current_conversations(pages, "mailboxId")
        .filter(support.is_open() & F.col("id").isNotNull())
        .groupBy("mailbox_id", "status", "id")
        .agg(F.min("customer_waiting_since_time").alias("waiting_since"))
        .groupBy("mailbox_id", "status")
        .agg(
            F.count("*").alias("conversations"),
            F.count_if(wait_seconds > DAY).alias("over_1_day"),
            F.count_if(wait_seconds > 7 * DAY).alias("over_7_days"),
            F.min("waiting_since").alias("oldest_waiting_since"),
        )
    )
    return backlog.join(mailbox_names, "mailbox_id", "left").select(
        "mailbox_id",
        "status",
        "mailbox_name",
        "conversations",
        "over_1_day",
        "over_7_days",
        "oldest_waiting_since",
    )


def conversation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history (SCD Type 2) of each support conversation from all polls.

    The sync keeps only the latest status. Each period ends when the next begins, and the current
    period has a null ``valid_to``. Null is treated as a distinct status.
    """
    endpoint = endpoints.CONVERSATIONS.only("status", "modifiedAt")
    records = get_all_records(Tables(spark, data_dir)["api_pages"], endpoint)
    version_key = ["id", "modifiedAt"]
    versions = latest_per_key(
        records.dropna(subset=version_key), version_key, FETCH_ORDER
    ).select("id", "status", F.col("modifiedAt").alias("valid_from"))
    status_changed = F.isnull("other") | ~F.col("status").eqNullSafe(
        F.col("other.status")
    )
    period_starts = (
        _join_adjacent_state(versions, -1)
        .filter(status_changed)
        .select(*versions.columns)
    )
    valid_to = F.col("other.valid_from")
    return _join_adjacent_state(period_starts, 1).select(
        "id",
        F.col("position").cast("int").alias("period_no"),
        "status",
        "valid_from",
        valid_to.alias("valid_to"),
        (F.unix_seconds(valid_to) - F.unix_seconds("valid_from")).alias("seconds"),
    )


def _join_adjacent_state(states: DataFrame, offset: int) -> DataFrame:
    """Add each state's chronological ``position`` and, as ``other``, the state at ``offset``.

    Uses a self-join on position instead of a lag/lead window to avoid skew when a conversation has
    a very large number of states.
    """
    ranked = rank_per_group(
        materialize(states), ["id"], F.col("valid_from"), "position"
    )
    shifted = ranked.select(
        "id",
        (F.col("position") - offset).alias("position"),
        F.struct("status", "valid_from").alias("other"),
    )
    return ranked.join(shifted, ["id", "position"], "left")
