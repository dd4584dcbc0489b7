"""Sync support desk mailboxes and conversations, and snapshot the open backlog daily."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.times import midnight_days_before
from basketline.operators.columns import flatten
from basketline.operators.joins import join_aggregate
from basketline.operators.merge import get_rows_to_insert, upsert
from basketline.operators.runs import (
    RUN_COLUMN,
    mark_as_earliest_run,
    next_run,
    run_array,
    get_run_times,
)
from basketline.plans.sync.loading import (
    Sync,
    read_since,
    run_syncs,
    summarize_table_sizes,
)
from basketline.scratch import materialize
from basketline.sources import endpoints
from basketline.sources.pages import Extract
from basketline.sources.store import Store, Table

MAILBOXES = Table("mailboxes", "id bigint, name string, email string")
CONVERSATIONS = Table(
    "conversations",
    """id bigint, mailbox_id bigint, created_by_id bigint, created_by_type string,
    created_by_first string, created_by_last string, created_by_email string,
    closed_by_user_type string, closed_by_user_first string, closed_by_user_last string,
    closed_by_user_email string, customer_waiting_since_time timestamp, number bigint,
    preview string, primary_customer_id bigint, primary_customer_type string,
    primary_customer_first string, primary_customer_last string, primary_customer_email string,
    source_type string, source_via string, state string, status string, subject string,
    tags string, type string, user_updated_at timestamp""",
    partition="trunc(customer_waiting_since_time, 'month')",
)
BACKLOG = Table("backlog", "active_date date, id bigint", partition="active_date")

OPEN_STATUSES = ("active", "pending")
LOOKBACK_DAYS = 4
# A business day's backlog is recorded from 20:00 on that day until 20:00 the next day.
BUSINESS_DAY_OFFSET_HOURS = 20


def is_open() -> Column:
    """Return a predicate matching open conversations, which make up the backlog."""
    return F.col("status").isin(*OPEN_STATUSES)


def _closing_run(runs: list[datetime]) -> Column:
    """Return the run that closes a conversation if it is missing from that run, or null if none.

    A poll returns everything modified in its lookback window, so a missing active conversation
    that started waiting within the window no longer exists at the source. Windows only move
    forward, so only the run immediately after the row's own run needs to be checked.
    """
    following_run = next_run(run_array(runs))
    in_window = F.col("customer_waiting_since_time") >= midnight_days_before(
        following_run, LOOKBACK_DAYS
    )
    return F.when((F.col("status") == "active") & in_window, following_run)


def upsert_and_close_missing(
    existing: DataFrame, batch: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Upsert a batch's non-empty ``runs`` and close conversations missing from the source."""
    status = F.when(_closing_run(runs).isNotNull(), "closed").otherwise(F.col("status"))
    updated_existing = (
        mark_as_earliest_run(existing).withColumn("status", status).drop(RUN_COLUMN)
    )
    return upsert(updated_existing, batch.withColumn("status", status), ["id"])


def snapshot_open_conversations(
    existing: DataFrame, batch: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Return ``run_at``, ``active_date`` and ``id`` of conversations open after each run."""
    runs_by_id = batch.groupBy("id").agg(F.collect_set(RUN_COLUMN).alias("returned_at"))
    versions = mark_as_earliest_run(existing).unionByName(
        batch.select(*existing.columns, RUN_COLUMN)
    )

    def is_open_at(run: Column) -> Column:
        return (run >= F.col(RUN_COLUMN)) & (
            F.col("gone_at").isNull() | (run < F.col("gone_at"))
        )

    offset = F.make_dt_interval(hours=F.lit(BUSINESS_DAY_OFFSET_HOURS))
    return (
        join_aggregate(versions.filter(is_open()), runs_by_id, ["id"])
        .withColumn("gone_at", F.least(next_run("returned_at"), _closing_run(runs)))
        .select(
            "id", F.explode(F.filter(run_array(runs), is_open_at)).alias(RUN_COLUMN)
        )
        .withColumn("active_date", F.to_date(F.col(RUN_COLUMN) - offset))
    )


def find_closable_conversations(store: Store, run: datetime) -> DataFrame:
    """Return the stored conversations that will be closed if they are missing from ``run``."""
    window_start = datetime.combine(
        run - timedelta(days=LOOKBACK_DAYS), time.min, run.tzinfo
    )
    recent_conversations = read_since(
        store, CONVERSATIONS, "customer_waiting_since_time", window_start
    )
    return recent_conversations.filter(F.col("status") == "active")


def _conversation_batch(extract: Extract) -> DataFrame:
    return flatten(extract.recent_records("modifiedAt", LOOKBACK_DAYS))


def merge_conversations(store: Store, extract: Extract) -> None:
    """Merge each run's conversations and append those still open to the backlog history.

    A run with no recent records closes nothing and takes no snapshot; otherwise a service outage
    would close every recent conversation.
    """
    batch = _conversation_batch(extract)
    runs = get_run_times(batch)
    if not runs:
        return
    before_merge = store.read(CONVERSATIONS)
    affected_rows = store.read_matching(CONVERSATIONS, batch, "id").unionByName(
        find_closable_conversations(store, runs[0])
    )
    store.rewrite(
        CONVERSATIONS,
        affected_rows,
        lambda existing: upsert_and_close_missing(existing, batch, runs),
    )

    # Dates only move forward, so only the latest partition can overlap with the new snapshots.
    latest_backlog = store.read(BACKLOG, store.periods(BACKLOG)[-1:])
    snapshots = snapshot_open_conversations(before_merge, batch, runs)
    store.append(
        BACKLOG, get_rows_to_insert(latest_backlog, snapshots, ["active_date", "id"])
    )


def get_current_conversations(pages: DataFrame, *fields: str) -> DataFrame:
    """Return each conversation's status and ``fields`` after all runs, for use in reports."""
    endpoint = endpoints.CONVERSATIONS.only(
        "status", "customerWaitingSince", "modifiedAt", *fields
    )
    batch = materialize(_conversation_batch(Extract.of(pages, endpoint)))
    return upsert_and_close_missing(
        batch.drop(RUN_COLUMN).limit(0), batch, get_run_times(batch)
    )


def get_latest_mailboxes(existing: DataFrame, extract: Extract) -> DataFrame:
    """Return the records of the latest run with a parseable page, falling back to ``existing``."""
    parseable_runs = get_run_times(extract.pages.filter(F.col("records").isNotNull()))
    if not parseable_runs:
        return existing
    return MAILBOXES.conform(
        extract.records().filter(F.col(RUN_COLUMN) == parseable_runs[-1])
    )


def replace_mailboxes(store: Store, extract: Extract) -> None:
    """Overwrite the entire mailbox table."""
    store.replace(MAILBOXES, get_latest_mailboxes(store.read(MAILBOXES), extract))


MAILBOX_SYNC = Sync(endpoints.MAILBOXES, replace_mailboxes, (MAILBOXES,))
CONVERSATION_SYNC = Sync(
    endpoints.CONVERSATIONS, merge_conversations, (CONVERSATIONS, BACKLOG)
)


def sync_support_desk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync mailboxes, conversations and the backlog, and return the table sizes."""
    store = run_syncs(Store(spark, target), data_dir, MAILBOX_SYNC, CONVERSATION_SYNC)
    return summarize_table_sizes(store, MAILBOXES, CONVERSATIONS, BACKLOG)


def sync_support_conversations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge four days of modified conversations per poll and close recent ones now missing."""
    return run_syncs(Store(spark, target), data_dir, CONVERSATION_SYNC).read(
        CONVERSATIONS
    )


def support_backlog_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync conversations and return the history of open conversations per business day."""
    return run_syncs(Store(spark, target), data_dir, CONVERSATION_SYNC).read(BACKLOG)


def refresh_mailboxes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the mailbox table with the latest parseable extract."""
    return run_syncs(Store(spark, target), data_dir, MAILBOX_SYNC).read(MAILBOXES)
