"""Version-based merge with a change log.

A run deletes every stored row for which it has the same key with a different version, older or
newer; a null on either side does not count as different. It then inserts its rows for the keys
that have no remaining rows. An update that leaves the version unchanged is therefore ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_false
from basketline.operators.joins import tiled_join, join_aggregate
from basketline.operators.runs import RUN_COLUMN, mark_as_earliest_run, next_run


def build_version_history(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Annotate all rows of ``target`` and of a batch of one or more runs with their merge outcome.

    ``accepted`` indicates whether a row enters the table, and ``replaced_at`` is the run that deletes
    it, if any. Both are computed from keys and versions only, so the full rows are shuffled once and
    the arrays collected per key have one entry per run. ``edited`` flags rows whose key also has a
    different version; ``version_changes`` needs only those rows.
    """
    all_rows = mark_as_earliest_run(target).unionByName(
        batch.select(*target.columns, RUN_COLUMN)
    )

    version_ranges = (
        all_rows.groupBy(*keys, RUN_COLUMN)
        .agg(F.min(version_col).alias("low"), F.max(version_col).alias("high"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(RUN_COLUMN, "low", "high")).alias("_spans"))
    )

    def has_different_version(version_range: Column) -> Column:
        return (version_range.low != F.col(version_col)) | (
            version_range.high != F.col(version_col)
        )

    replaced_at = next_run(F.filter("_spans", has_different_version)[RUN_COLUMN]).alias(
        "replaced_at"
    )
    edited = coalesce_false(F.exists("_spans", has_different_version)).alias("edited")

    # A key's rows are accepted from its first run, then from each run that deletes its last row.
    def append_accepted_run(acc: Column, run: Column) -> Column:
        is_last_accepted = run[RUN_COLUMN] == F.element_at(acc, -1)
        return F.when(is_last_accepted, F.array_append(acc, run.vacated_at)).otherwise(
            acc
        )

    fully_replaced_at = F.when(
        F.every(F.col("replaced_at").isNotNull()), F.max("replaced_at")
    )
    runs = F.sort_array(F.collect_list(F.struct(RUN_COLUMN, "vacated_at")))
    accepted_runs = (
        join_aggregate(
            all_rows.select(*keys, RUN_COLUMN, version_col).distinct(),
            version_ranges,
            keys,
        )
        .select(*keys, RUN_COLUMN, replaced_at)
        .groupBy(*keys, RUN_COLUMN)
        .agg(fully_replaced_at.alias("vacated_at"))
        .groupBy(*keys)
        .agg(
            F.aggregate(runs, F.array(F.min(RUN_COLUMN)), append_accepted_run).alias(
                "_holders"
            )
        )
    )
    accepted = F.col("_holders").isNull() | coalesce_false(
        F.array_contains("_holders", F.col(RUN_COLUMN))
    )
    return join_aggregate(
        all_rows, accepted_runs.join(version_ranges, list(keys)), keys
    ).select(*all_rows.columns, replaced_at, accepted.alias("accepted"), edited)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the table's current rows after all runs have been applied."""
    current = history.filter(F.col("accepted") & F.col("replaced_at").isNull())
    return current.drop(RUN_COLUMN, "replaced_at", "accepted", "edited")


def version_changes(
    history: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tracked_cols: Mapping[str, Column],
) -> DataFrame:
    """Return a change log pairing each deleted row with the differing rows of the run that deleted it.

    ``version_col`` and ``tracked_cols`` appear twice, suffixed ``_old`` and ``_new``. Distinct
    versions are joined first, so duplicates with the same version are never compared and the cost
    stays proportional to the size of the change log.
    """

    def select_with_suffix(df: DataFrame, run_col: str, suffix: str) -> DataFrame:
        columns = {version_col: F.col(version_col), **tracked_cols}
        renamed = [column.alias(f"{name}_{suffix}") for name, column in columns.items()]
        return df.select(*keys, F.col(run_col).alias(RUN_COLUMN), *renamed)

    old = select_with_suffix(history.filter("accepted"), "replaced_at", "old")
    new = select_with_suffix(history, RUN_COLUMN, "new")
    old_keys = [*keys, RUN_COLUMN, f"{version_col}_old"]
    new_keys = [*keys, RUN_COLUMN, f"{version_col}_new"]
    transitions = (
        old.select(*old_keys)
        .distinct()
        .join(new.select(*new_keys).distinct(), [*keys, RUN_COLUMN])
        .filter(F.col(f"{version_col}_old") != F.col(f"{version_col}_new"))
    )
    return tiled_join(
        join_aggregate(old, transitions, old_keys, "inner"), new, new_keys
    )
