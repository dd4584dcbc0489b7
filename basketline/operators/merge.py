"""Strategies for merging a batch into a target table, implemented as pure functions.

A batch with a ``run_at`` column may contain several runs. The result is identical to merging them
sequentially, oldest first, but a backlog takes one pass over the table instead of one per run.
Keys are compared with plain equality: nulls never match, and duplicates within a run are kept.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.operators.joins import anti_join, join_aggregate, semi_join
from basketline.operators.runs import RUN_COLUMN, mark_as_earliest_run


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with the batch rows added, replacing all existing rows with the same key."""
    incoming = (
        _filter_to_selected_runs(batch, batch, keys, F.max)
        if RUN_COLUMN in batch.columns
        else batch
    )
    return anti_join(target, batch, keys).unionByName(incoming.select(*target.columns))


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows to append to an insert-only table that keeps each key's first version."""
    if RUN_COLUMN not in batch.columns:
        return anti_join(batch, target, keys)
    key_runs = mark_as_earliest_run(target.select(*keys)).unionByName(
        batch.select(*keys, RUN_COLUMN)
    )
    return _filter_to_selected_runs(batch, key_runs, keys, F.min)


def get_latest_month_rows(
    batch: DataFrame, group_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Reduce a daily report to the latest run per group and date, ready to upsert by date.

    Within a group, each run contributes only the month of its own latest date, and the latest run
    that contributes a date is kept. Both steps operate on distinct dates, so the window sees one
    row per day regardless of the group's size.
    """
    latest_date = F.max(date_col).over(Window.partitionBy(*group_keys, RUN_COLUMN))
    latest_runs = (
        batch.select(*group_keys, RUN_COLUMN, date_col)
        .distinct()
        .withColumn("month_start", F.trunc(latest_date, "month"))
        .filter(F.col(date_col) >= F.col("month_start"))
        .groupBy(*group_keys, date_col)
        .agg(F.max(RUN_COLUMN).alias(RUN_COLUMN))
    )
    return semi_join(batch, latest_runs, [*group_keys, date_col, RUN_COLUMN]).drop(
        RUN_COLUMN
    )


def _filter_to_selected_runs(
    batch: DataFrame,
    key_runs: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Filter the batch so keys found in several runs keep only the run selected by ``agg_func``."""
    conflicts = (
        key_runs.groupBy(*keys)
        .agg(
            agg_func(RUN_COLUMN).alias("_winner"),
            (F.min(RUN_COLUMN) < F.max(RUN_COLUMN)).alias("_contested"),
        )
        .filter("_contested")
    )
    is_selected = F.col("_winner").isNull() | (F.col("_winner") == F.col(RUN_COLUMN))
    return (
        join_aggregate(batch, conflicts, keys)
        .filter(is_selected)
        .select(*batch.columns)
    )
