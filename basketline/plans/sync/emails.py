"""Incremental sync of email marketing campaigns and their events."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import HOUR
from basketline.functions.times import millis_to_timestamp
from basketline.operators.columns import flatten
from basketline.operators.joins import join_aggregate, semi_join
from basketline.operators.merge import get_rows_to_insert
from basketline.operators.ranking import nulls_greatest_fields, rank_per_group
from basketline.operators.runs import (
    RUN_COLUMN,
    filter_after_run,
    high_water_marks,
    count_rows_per_run,
)
from basketline.plans.sync.loading import (
    BAD_LINES,
    PROCESSED_FILES,
    Sync,
    clear,
    create,
    load_lines,
    read_since,
    run_syncs,
    find_unprocessed_files,
)
from basketline.plans.sync.progress import Progress
from basketline.scratch import cached, materialize
from basketline.sources.endpoints import MARKETING_EMAILS
from basketline.sources.landed import (
    FILE_KEY,
    Layout,
    bad_lines,
    filter_files_by_prefix,
    filter_valid_lines,
    read_report,
)
from basketline.sources.pages import Extract, get_all_records
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

CAMPAIGNS = Table(
    "campaigns",
    """ab boolean, analytics_page_type string, created timestamp, from_name string, name string,
    id bigint, campaign string, campaign_name string, email_campaign_id bigint, run_at timestamp""",
)
EVENTS = Table(
    "events",
    "created timestamp, id string, recipient string, type string, email_campaign_id bigint",
    partition="trunc(created, 'week')",
)
RECOVERED_EVENTS = Table("recovered_events", EVENTS.schema)

# Deduplication key for events. The service may return the same event under several ids.
EVENT_KEY = ("created", "recipient", "type", "email_campaign_id")
POLLED_EVENT_KEY = ("created", "recipient", "event_type", "email_campaign_id")
# Lookback from the latest stored event, so that each poll picks up late-arriving events.
OVERLAP_HOURS = 4
# A symbol that marketing adds to email names. It is stripped before loading.
NAME_DECORATION = "✈"
# Upper bound for event times, since a corrupt timestamp may exceed the range of datetime.
_YEAR_9999_EPOCH_SECONDS = 253_370_764_800

LEFTOVER_FOLDER = "email/"
LEFTOVER_CAMPAIGN_FILE = "email/campaigns.csv"
LEFTOVER_LAYOUT = Layout(
    leading_lines=1,
    cells={
        "created": "bigint",
        "id": "string",
        "recipient": "string",
        "event_type": "string",
        "email_campaign_id": "bigint",
    },
    separator="|",
)


def explode_campaigns(emails: DataFrame) -> DataFrame:
    """Explode marketing emails into one row per listed campaign id."""
    return (
        flatten(emails)
        .withColumn("email_campaign_id", F.explode("all_email_campaign_ids"))
        .withColumn("created", millis_to_timestamp("created"))
        .withColumn("name", F.replace("name", F.lit(NAME_DECORATION)))
        .drop("all_email_campaign_ids")
    )


def get_current_campaigns(pages: DataFrame, *columns: str) -> DataFrame:
    """Derive the campaigns table from all runs for reports, with campaign id and ``columns``."""
    campaigns = explode_campaigns(get_all_records(pages, MARKETING_EMAILS))
    batch = materialize(campaigns.select("email_campaign_id", *columns, RUN_COLUMN))
    return get_rows_to_insert(batch.limit(0), batch, ["email_campaign_id"]).drop(
        RUN_COLUMN
    )


def to_events_schema(polled: DataFrame) -> DataFrame:
    """Convert polled events to the column names and types of the events table."""
    return polled.withColumn(
        "created", millis_to_timestamp("created")
    ).withColumnRenamed("event_type", "type")


def poll_cursors(polled: DataFrame, newest_stored: int | None = None) -> DataFrame:
    """Return each poll's starting ``cursor_millis``, or null if there is no high-water mark yet."""
    cursor = F.col("mark") - OVERLAP_HOURS * HOUR * 1_000
    watermarks = high_water_marks(polled, "created", newest_stored)
    return watermarks.select(RUN_COLUMN, cursor.alias("cursor_millis"))


def add_campaigns(store: Store, extract: Extract) -> None:
    """Insert new campaigns, each tagged with the run that first listed it."""
    batch = explode_campaigns(extract.records())
    store.append(
        CAMPAIGNS,
        get_rows_to_insert(store.read(CAMPAIGNS), batch, ["email_campaign_id"]),
    )


CAMPAIGN_SYNC = Sync(MARKETING_EMAILS, add_campaigns, (CAMPAIGNS,))


def find_leftover_files(landed_files: DataFrame) -> DataFrame:
    """Return the event files that an interrupted email sync left in the landing zone."""
    return filter_files_by_prefix(landed_files, LEFTOVER_FOLDER).filter(
        F.col("file_path") != LEFTOVER_CAMPAIGN_FILE
    )


def load_emails(
    store: Store,
    tables: Tables,
    with_leftovers: bool,
    listings: Mapping[datetime, int] | None = None,
) -> None:
    """Load the campaigns of the pending runs, then their events. The caller must commit.

    Late-arriving events, files or campaigns trigger a full rebuild of the events table, since each
    run's cursor and requested campaigns depend on all earlier runs. Pass ``listings`` to reuse
    precomputed counts of marketing email pages per run.
    """
    pages = tables["api_pages"]
    if listings is None:
        listings = count_rows_per_run(
            pages.filter(F.col("endpoint") == MARKETING_EMAILS.name)
        )
    CAMPAIGN_SYNC.apply(store, pages, listings)
    polled = tables["email_events"]
    files = find_leftover_files(tables["landed_files"]) if with_leftovers else None
    event_counts = count_rows_per_run(polled)
    file_counts = count_rows_per_run(files) if with_leftovers else {}
    if not event_counts and not file_counts:
        create(store, EVENTS)
        return
    last_run = max(event_counts | file_counts)
    page_counts = {run: count for run, count in listings.items() if run <= last_run}
    progress = Progress(
        store, EVENTS.name, events=event_counts, files=file_counts, pages=page_counts
    )
    if not progress.pending:
        return

    last_applied = progress.after()
    if last_applied is None:
        clear(store, EVENTS)
    candidates = _filter_known_campaign_events(
        store, filter_after_run(polled, last_applied)
    )
    if file_counts:
        leftover_events = _ingest_leftover_lines(
            store, files, anew=last_applied is None
        )
        candidates = candidates.unionByName(
            leftover_events.select(*polled.columns), allowMissingColumns=True
        )
    _add_events(store, candidates)
    if last_applied is None and store.periods(RECOVERED_EVENTS):
        recovered_events = store.read(RECOVERED_EVENTS).exceptAll(store.read(EVENTS))
        store.append(EVENTS, _find_new_events(store, materialize(recovered_events)))
    progress.record()


def _filter_known_campaign_events(store: Store, polled: DataFrame) -> DataFrame:
    """Keep polled events whose campaign was first seen (``known_since``) in or before their run."""
    first_seen = (
        store.read(CAMPAIGNS)
        .groupBy("email_campaign_id")
        .agg(F.min(RUN_COLUMN).alias("known_since"))
    )
    joined = join_aggregate(polled, first_seen, ["email_campaign_id"], "inner")
    return joined.filter(F.col(RUN_COLUMN) >= F.col("known_since"))


def _ingest_leftover_lines(store: Store, files: DataFrame, anew: bool) -> DataFrame:
    """Return the valid lines of unprocessed files, or of all files if ``anew`` is set.

    Unprocessed files have their bad lines quarantined and are marked as processed.
    """
    unprocessed_files = materialize(find_unprocessed_files(store, files))
    files_to_read = files if anew else semi_join(files, unprocessed_files, FILE_KEY)
    lines = materialize(read_report(files_to_read, LEFTOVER_LAYOUT))
    store.append(BAD_LINES, semi_join(bad_lines(lines), unprocessed_files, FILE_KEY))
    store.append(PROCESSED_FILES, unprocessed_files)
    return filter_valid_lines(lines)


def _add_events(store: Store, candidates: DataFrame) -> None:
    """Append new events. The cursor filter applies only to polled ones (``known_since`` is set)."""
    latest_partition = store.read(EVENTS, store.periods(EVENTS)[-1:])
    (newest_stored,) = latest_partition.agg(F.unix_millis(F.max("created"))).first()
    with cached(candidates):
        accepted = candidates.join(
            poll_cursors(candidates, newest_stored), RUN_COLUMN
        ).filter(
            "known_since IS NULL OR cursor_millis IS NULL OR created >= cursor_millis"
        )
        batch = to_events_schema(accepted).drop("known_since", "cursor_millis")
        store.append(EVENTS, _find_new_events(store, batch))


def _find_new_events(store: Store, batch: DataFrame) -> DataFrame:
    """Return the batch rows to insert, reading stored events only from the batch's earliest time."""
    if not store.periods(EVENTS):
        return get_rows_to_insert(EVENTS.empty(store.spark), batch, EVENT_KEY)
    (min_epoch,) = batch.agg(
        F.least(F.unix_seconds(F.min("created")), F.lit(_YEAR_9999_EPOCH_SECONDS))
    ).first()
    if min_epoch < 0:
        existing = store.read(EVENTS)
    else:
        existing = read_since(
            store, EVENTS, "created", datetime.fromtimestamp(min_epoch, UTC)
        )
    return get_rows_to_insert(semi_join(existing, batch, EVENT_KEY), batch, EVENT_KEY)


def _run_email_sync(
    spark: SparkSession, data_dir: str, target: str | None, with_leftovers: bool
) -> Store:
    store = Store(spark, target)
    load_emails(store, Tables(spark, data_dir), with_leftovers)
    store.commit()
    return store


def sync_email_campaigns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Explode marketing emails into their campaign ids and insert the new campaigns."""
    return (
        run_syncs(Store(spark, target), data_dir, CAMPAIGN_SYNC)
        .read(CAMPAIGNS)
        .drop(RUN_COLUMN)
    )


def sync_email_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the campaigns, then append their new events using a four-hour lookback."""
    return _run_email_sync(spark, data_dir, target, with_leftovers=False).read(EVENTS)


def sync_email_marketing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the campaigns, then load both polled events and leftover files into the events table.

    Events from leftover files bypass the campaign and cursor filters, and advance the cursor of
    later polls like any other stored event.
    """
    return _run_email_sync(spark, data_dir, target, with_leftovers=True).read(EVENTS)


def campaigns_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaigns with their ``position`` in the polling order, newest first."""
    campaigns = get_current_campaigns(Tables(spark, data_dir)["api_pages"], "created")
    sort_key = F.struct(*nulls_greatest_fields("created", "email_campaign_id"))
    ranked = rank_per_group(campaigns, [], sort_key, "position", descending=True)
    return ranked.select("position", "email_campaign_id", "created")


def recover_leftover_event_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the event files left by an interrupted email sync, skipping duplicate events.

    Events are appended to the events table in ``target``, usually the one written by
    ``sync_email_events``. If the table does not exist, it is seeded with all polled events. Returns
    the rows added by all recoveries so far.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, target)
    if EVENTS.name not in store.table_names():
        store.append(EVENTS, to_events_schema(tables["email_events"]))

    def append_new_events(lines: DataFrame) -> None:
        with cached(
            _find_new_events(store, EVENTS.conform(to_events_schema(lines)))
        ) as new_events:
            store.append(EVENTS, new_events)
            store.append(RECOVERED_EVENTS, new_events)

    files = find_leftover_files(tables["landed_files"])
    unprocessed_files = materialize(find_unprocessed_files(store, files))
    if not unprocessed_files.isEmpty():
        lines = read_report(
            semi_join(files, unprocessed_files, FILE_KEY), LEFTOVER_LAYOUT
        )
        load_lines(store, lines, append_new_events)
        store.append(PROCESSED_FILES, unprocessed_files)
    store.commit()
    return store.read(RECOVERED_EVENTS)
