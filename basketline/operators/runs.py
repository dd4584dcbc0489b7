"""Helpers for runs. A run is the set of rows ingested by one poll or load, identified by ``run_at``.

The number of runs depends on the schedule rather than the data volume, so they are safe to collect.
"""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMN = "run_at"

_EPOCH = datetime.fromtimestamp(0, UTC)


def aggregate_per_run(df: DataFrame, agg_expr: Column) -> dict:
    """Return the value of ``agg_expr`` for each run, oldest run first."""
    rows = df.groupBy(F.unix_micros(RUN_COLUMN)).agg(agg_expr).collect()
    return {
        _EPOCH + timedelta(microseconds=micros): value for micros, value in sorted(rows)
    }


def count_rows_per_run(df: DataFrame) -> dict[datetime, int]:
    """Return the row count of each run, oldest run first."""
    return aggregate_per_run(df, F.count("*"))


def get_run_times(df: DataFrame) -> list[datetime]:
    """Return the distinct run timestamps in ``df``, oldest first."""
    return list(count_rows_per_run(df))


def filter_after_run(df: DataFrame, last_applied: datetime | None) -> DataFrame:
    """Return the rows from runs after ``last_applied``, or all rows if it is ``None``."""
    return df if last_applied is None else df.filter(F.col(RUN_COLUMN) > last_applied)


def mark_as_earliest_run(stored: DataFrame) -> DataFrame:
    """Tag stored rows with a sentinel ``run_at`` that precedes every real run."""
    return stored.withColumn(RUN_COLUMN, F.lit("0001-01-02").cast("timestamp"))


def run_array(runs: Sequence[datetime]) -> Column:
    """Return the run timestamps as an array literal."""
    return F.lit([run.isoformat() for run in runs]).cast("array<timestamp>")


def next_run(runs: Column | str) -> Column:
    """Return the earliest timestamp in ``runs`` after the row's ``run_at``, or null if there is none."""
    return F.array_min(F.filter(runs, lambda run: run > F.col(RUN_COLUMN)))


def high_water_marks(
    df: DataFrame, column: str, stored: int | None = None
) -> DataFrame:
    """Return each run's high-water ``mark``: the maximum of ``stored`` and ``column`` in earlier runs.

    An extra row with a null ``run_at`` holds the mark for the next run. The marks are embedded in
    the plan as a single literal, regardless of the number of runs.
    """
    marks, mark = [], stored
    for run, run_max in aggregate_per_run(df, F.max(column)).items():
        marks.append({RUN_COLUMN: run.isoformat(), "mark": mark})
        mark = max(
            (value for value in (mark, run_max) if value is not None), default=None
        )
    marks.append({RUN_COLUMN: None, "mark": mark})
    marks_array = F.from_json(
        F.lit(json.dumps(marks)),
        f"array<struct<{RUN_COLUMN}: timestamp, mark: bigint>>",
    )
    return df.sparkSession.range(0, 1, numPartitions=1).select(F.inline(marks_array))
