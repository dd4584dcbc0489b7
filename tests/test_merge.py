"""Test single-pass merges of a backlog of runs against sequential merges in plain Python."""

from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from basketline.operators.merge import get_latest_month_rows, get_rows_to_insert, upsert
from basketline.operators.versions import (
    get_current_versions,
    build_version_history,
    version_changes,
)
from basketline.plans.sync.support import (
    snapshot_open_conversations,
    upsert_and_close_missing,
)
from tests.support import make_df, sort_rows, rows

RUNS = [datetime(2024, 1, day, 12) for day in (10, 11, 13, 14, 20)]
SCHEMA = "key int, version int, value int"


@pytest.fixture
def random() -> Random:
    return Random(11)


def random_rows(rng: Random) -> list[tuple]:
    """Generate rows with absent, unique and duplicate keys and nullable, low-cardinality versions."""
    return [
        (rng.choice([None, *range(400)]), rng.choice([None, 1, 1, 1, 2, 2, 3]), value)
        for value in rng.sample(range(10**6), 450)
    ]


def backlog(spark, schema: str, batches: list[list[tuple]]):
    timestamped_rows = [
        (*row, run_at)
        for run_at, batch in zip(RUNS, batches, strict=True)
        for row in batch
    ]
    return make_df(spark, f"{schema}, run_at timestamp", timestamped_rows)


def non_null_keys(table: list[tuple]) -> set:
    return {row[0] for row in table} - {None}


def test_batch_without_run_at_is_treated_as_single_run(spark):
    target_df = make_df(spark, "id int, v string", [(1, "a"), (2, "a")])
    batch_df = make_df(spark, "id int, v string", [(2, "b"), (3, "b"), (3, "c")])
    assert rows(upsert(target_df, batch_df, ["id"])) == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
    ]
    assert rows(get_rows_to_insert(target_df, batch_df, ["id"])) == [(3, "b"), (3, "c")]


def test_upsert(spark, random):
    table, batches = random_rows(random), [random_rows(random) for _ in RUNS]
    result_df = upsert(
        make_df(spark, SCHEMA, table), backlog(spark, SCHEMA, batches), ["key"]
    )
    for batch in batches:
        batch_keys = non_null_keys(batch)
        table = [row for row in table if row[0] not in batch_keys] + batch
    assert rows(result_df) == sort_rows(table)


def test_get_rows_to_insert(spark, random):
    table = random_rows(random)
    batches = [random_rows(random) for _ in RUNS]
    result_df = get_rows_to_insert(
        make_df(spark, SCHEMA, table), backlog(spark, SCHEMA, batches), ["key"]
    )
    inserted_rows = []
    for batch in batches:
        existing_keys = non_null_keys(table + inserted_rows)
        inserted_rows += [row for row in batch if row[0] not in existing_keys]
    assert rows(result_df.drop("run_at")) == sort_rows(inserted_rows)


def test_versioned_merge_and_change_log(spark, random):
    def is_version_change(old: tuple, new: tuple) -> bool:
        return (
            None not in (old[0], old[1], new[1])
            and old[0] == new[0]
            and old[1] != new[1]
        )

    table, batches = random_rows(random), [random_rows(random) for _ in RUNS]
    history_df = build_version_history(
        make_df(spark, SCHEMA, table),
        backlog(spark, SCHEMA, batches),
        ["key"],
        "version",
    )
    expected_changes = []
    for batch in batches:
        expected_changes += [
            (*old, *new[1:])
            for old in table
            for new in batch
            if is_version_change(old, new)
        ]
        unchanged_rows = [
            old
            for old in table
            if not any(is_version_change(old, new) for new in batch)
        ]
        unchanged_keys = non_null_keys(unchanged_rows)
        table = unchanged_rows + [new for new in batch if new[0] not in unchanged_keys]

    changes_df = version_changes(
        history_df, ["key"], "version", {"value": F.col("value")}
    )
    columns = ("key", "version_old", "value_old", "version_new", "value_new")
    assert rows(get_current_versions(history_df)) == sort_rows(table)
    assert rows(changes_df, *columns) == sort_rows(expected_changes)


def test_daily_refresh_upserts_only_latest_month_of_each_run(spark, random):
    def make_report() -> list[tuple]:
        return [
            (
                random.randrange(60),
                date(2023, 12, 27) + timedelta(random.randrange(7)),
                value,
            )
            for value in random.sample(range(10**6), 200)
        ]

    schema, table, batches = (
        "account int, day date, value int",
        make_report(),
        [make_report() for _ in RUNS],
    )
    latest_month_df = get_latest_month_rows(
        backlog(spark, schema, batches), ["account"], "day"
    )
    result_df = upsert(
        make_df(spark, schema, table), latest_month_df, ["account", "day"]
    )
    for batch in batches:
        latest_day_by_account = {account: day for account, day, _ in sorted(batch)}
        latest_month_rows = [
            row
            for row in batch
            if row[1] >= latest_day_by_account[row[0]].replace(day=1)
        ]
        upsert_keys = {row[:2] for row in latest_month_rows}
        table = [row for row in table if row[:2] not in upsert_keys] + latest_month_rows
    assert rows(result_df) == sort_rows(table)


def test_closes_missing_conversations_and_snapshots_open_ones(spark, random):
    def make_conversations() -> list[tuple]:
        timestamps = [
            None,
            *(datetime(2024, 1, 4) + timedelta(hours=12 * n) for n in range(30)),
        ]
        statuses = ["active", "active", "pending", "closed", None]
        ids = [None, *range(400)]
        return [
            tuple(map(random.choice, (ids, statuses, timestamps))) for _ in range(200)
        ]

    schema = "id int, status string, customer_waiting_since_time timestamp"
    table, batches = make_conversations(), [make_conversations() for _ in RUNS]
    args = (
        make_df(spark, schema, table),
        backlog(spark, schema, batches),
        [run_at.replace(tzinfo=UTC) for run_at in RUNS],
    )
    expected_snapshots = []
    for run_at, batch in zip(RUNS, batches, strict=True):
        cutoff, batch_keys = run_at.replace(hour=0) - timedelta(days=4), non_null_keys(
            batch
        )
        table = batch + [
            (
                key,
                (
                    "closed"
                    if status == "active" and since and since >= cutoff
                    else status
                ),
                since,
            )
            for key, status, since in table
            if key not in batch_keys
        ]
        expected_snapshots += [
            (run_at, key) for key, status, _ in table if status in ("active", "pending")
        ]
    assert rows(upsert_and_close_missing(*args)) == sort_rows(table)
    assert rows(snapshot_open_conversations(*args), "run_at", "id") == sort_rows(
        expected_snapshots
    )
