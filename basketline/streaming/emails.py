"""Streaming jobs for polled email events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY
from basketline.operators.joins import anti_join, semi_join
from basketline.operators.merge import upsert
from basketline.operators.nearest import asof_join_next_timestamp
from basketline.operators.runs import RUN_COLUMN, filter_after_run, count_rows_per_run
from basketline.plans.sync.emails import (
    EVENT_KEY,
    OVERLAP_HOURS,
    POLLED_EVENT_KEY,
    to_events_schema,
    poll_cursors,
)
from basketline.plans.sync.loading import clear
from basketline.plans.sync.progress import Progress
from basketline.scratch import materialize
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables
from basketline.streaming.runner import run_available_batches

DISTINCT_EVENTS = Table(
    "distinct_events",
    "created timestamp, recipient string, type string, email_campaign_id bigint",
    partition="trunc(created, 'week')",
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    """email_campaign_id bigint, hour_start timestamp, events bigint, opens bigint, clicks bigint,
    bounces bigint""",
    partition="trunc(hour_start, 'week')",
)
SENDS = Table(
    "sends",
    """email_campaign_id bigint, recipient string, sent_at timestamp, opened_at timestamp,
    millis_to_open bigint""",
    partition="trunc(sent_at, 'week')",
)

# Maps each hourly metric column to the event type it counts.
COUNTED_EVENTS = {"opens": "OPEN", "clicks": "CLICK", "bounces": "BOUNCE"}
OPEN_WINDOW = DAY


def _select_event_keys(raw_events: DataFrame) -> DataFrame:
    """Select the event key columns, dropping rows where any of them is null."""
    return to_events_schema(raw_events).select(*EVENT_KEY).dropna()


def _append_new_events(store: Store, batch: DataFrame) -> DataFrame:
    """Append a batch's unseen events to ``DISTINCT_EVENTS`` and return them.

    Events may be arbitrarily late, so no watermark could bound a state store. Deduplication runs
    against the table instead, reading only the weekly partitions that the batch has events in.
    """
    seen_events = store.read(DISTINCT_EVENTS, store.periods_of(DISTINCT_EVENTS, batch))
    new_events = materialize(anti_join(batch.distinct(), seen_events, EVENT_KEY))
    store.append(DISTINCT_EVENTS, new_events)
    return new_events


def stream_dedup_email_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate events from overlapping polls, allowing four hours of lateness.

    The watermark drops events that are late relative to polls from earlier job runs and evicts old
    state. It does not advance within a batch, so polls that accumulated since the last run are also
    filtered by the cursors they would have had if processed sequentially. Rows that arrive for a
    poll the watermark has already passed trigger a full reprocess.
    """
    tables, store = Tables(spark, data_dir), Store(spark, target)
    poll_counts = count_rows_per_run(tables["email_events"])
    # An interrupted batch is replayed on its original files, so rows can be late for its polls too.
    attempts_store = Store(spark, f"{store.root}/_attempts")
    applied, attempted = (
        Progress(s, "polls", events=poll_counts) for s in (store, attempts_store)
    )
    progress = attempted if attempted.late else applied

    pending_events = filter_after_run(tables["email_events"], progress.after())
    cursors = poll_cursors(
        pending_events.dropna(subset=POLLED_EVENT_KEY)
    ).withColumnRenamed(RUN_COLUMN, "poll")
    # A poll that lands during job startup uses the cursor that follows all known polls.
    known_poll = F.when(
        F.col(RUN_COLUMN) <= F.lit(max(poll_counts, default=None)), F.col(RUN_COLUMN)
    )
    on_time_events = (
        tables.stream("email_events")
        .join(cursors, known_poll.eqNullSafe(F.col("poll")), "left")
        .filter("cursor_millis IS NULL OR created > cursor_millis")
    )
    deduped_events = (
        _select_event_keys(on_time_events)
        # The watermark starts at the epoch, so a placeholder time of 0 would be dropped as late.
        .withColumn("event_time", F.greatest("created", F.timestamp_millis(F.lit(1))))
        .withWatermark("event_time", f"{OVERLAP_HOURS} hours")
        .dropDuplicates()
    )
    tables_to_clear = [DISTINCT_EVENTS] if progress.late else []

    def append_events(batch_store: Store, batch: DataFrame) -> None:
        clear(batch_store, *tables_to_clear)
        tables_to_clear.clear()
        batch_store.append(DISTINCT_EVENTS, batch)
        Progress(batch_store, "polls", events=poll_counts).record()

    attempted.record()
    if not progress.late:
        attempts_store.commit()
    store = run_available_batches(
        "dedup_events",
        deduped_events,
        store.root,
        append_events,
        from_start=progress.late,
    )
    attempts_store.commit()
    return store.read(DISTINCT_EVENTS)


def _add_hourly_counts(store: Store, batch: DataFrame) -> None:
    group_keys = ["email_campaign_id", "hour_start"]
    batch_counts = (
        _append_new_events(store, batch)
        .withColumn("hour_start", F.date_trunc("hour", "created"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(F.col("type") == event_type).alias(name)
                for name, event_type in COUNTED_EVENTS.items()
            ),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("events", *COUNTED_EVENTS)]
    store.rewrite(
        HOURLY_COUNTS,
        batch_counts,
        lambda stored_df: stored_df.unionByName(batch_counts)
        .groupBy(*group_keys)
        .agg(*sums),
    )


def stream_campaign_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain distinct event counts per campaign and hour, accepting arbitrarily late events."""
    raw_events = Tables(spark, data_dir).stream("email_events", files_per_batch)
    return run_available_batches(
        "hourly_counts", _select_event_keys(raw_events), target, _add_hourly_counts
    ).read(HOURLY_COUNTS)


def _match_sends_to_opens(store: Store, batch: DataFrame) -> None:
    """Match opens to the batch's new sends and to stored sends that its new opens may affect."""
    join_keys = ["email_campaign_id", "recipient"]
    open_window = F.make_dt_interval(secs=F.lit(OPEN_WINDOW))
    is_open = F.col("type") == "OPEN"
    new_events = _append_new_events(store, batch)

    new_opens = new_events.filter(is_open)
    lookback_bounds = F.explode(
        F.array("created", F.col("created") - open_window)
    ).alias("sent_at")
    stored_sends = store.read(
        SENDS, store.periods_of(SENDS, new_opens.select(lookback_bounds))
    )
    sends = materialize(
        semi_join(stored_sends, new_opens, join_keys)
        .select(*join_keys, "sent_at")
        .union(new_events.filter(~is_open).select(*join_keys, "created"))
    )

    lookahead_bounds = F.explode(
        F.array("sent_at", F.col("sent_at") + open_window)
    ).alias("created")
    partitions = store.periods_of(DISTINCT_EVENTS, sends.select(lookahead_bounds))
    opens = semi_join(
        store.read(DISTINCT_EVENTS, partitions).filter(is_open), sends, join_keys
    )
    matched_df = asof_join_next_timestamp(
        sends.withColumn("millis", F.unix_millis("sent_at")),
        opens.withColumn("millis", F.unix_millis("created")),
        join_keys,
        OPEN_WINDOW,
    ).withColumns(
        {
            "opened_at": F.timestamp_millis("match"),
            "millis_to_open": F.col("match") - F.col("millis"),
        }
    )
    store.rewrite(
        SENDS,
        sends,
        lambda stored_df: upsert(stored_df, matched_df, [*join_keys, "sent_at"]),
    )


def stream_send_to_open(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each sent email to its first open within a day, regardless of arrival order."""
    raw_events = Tables(spark, data_dir).stream("email_events", files_per_batch)
    sends_and_opens = _select_event_keys(
        raw_events.filter(F.col("event_type").isin("SENT", "OPEN"))
    )
    return run_available_batches(
        "send_to_open", sends_and_opens, target, _match_sends_to_opens
    ).read(SENDS)
