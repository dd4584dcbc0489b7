"""Equi-joins that let adaptive query execution (AQE) split skewed keys. Null keys never match."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.operators.columns import union_all
from basketline.scratch import materialize

_UNBOUNDED_PARTITIONS = 2**31 - 1
TILE_ROWS = 256
ROWS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 50_000


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df``, a table that grows with the data volume.

    Spark estimates table size from compressed files. A table that looks small enough to broadcast
    can take over twenty times as much memory, and unlike a shuffled table it cannot spill to disk.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized ``df`` has few rows, otherwise a shuffle join."""
    return (
        F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else force_shuffle_join(df)
    )


def estimate_task_count(df: DataFrame, fanout: Column) -> int:
    """Estimate the task count for a step that expands each row of ``df`` into ``fanout`` rows.

    Spark sizes tasks by their input, which is a poor estimate for such a step. This targets about
    ``ROWS_PER_TASK`` output rows per task, or fewer if cores would otherwise be idle.
    """
    (output_rows,) = df.agg(F.sum(fanout.cast("double"))).first()
    return max(
        ceil((output_rows or 0) / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def enable_skew_split(df: DataFrame) -> DataFrame:
    """Force a join to reshuffle ``df`` instead of reusing its partitioning.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated or joined on the same key does not, which would send all rows of a hot key to
    one task. Coalescing to more partitions than exist moves no data but discards the known output
    partitioning. A side that Spark considers small enough is still broadcast.
    """
    return df.coalesce(_UNBOUNDED_PARTITIONS)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with one row per key."""
    return df.join(enable_skew_split(agg_df), list(keys), how)


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``left``, which is unique on ``keys``, to ``right``, which may have hot keys.

    Spark cannot split the right side of a left join. Padding ``right`` with a null-valued row per
    unmatched key allows an inner join, which it can split. The keys of ``left`` are read twice.
    """
    non_null = right.dropna(subset=list(keys))
    padded = union_all([non_null, anti_join(left.select(*keys), non_null, keys)])
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(padded.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Spark splits a join by input size, which is a poor estimate of a many-to-many key's output. Each
    key's ``right`` rows are hashed into tiles, and its ``left`` rows are replicated to every tile.
    Identical ``right`` rows share a tile. If set, ``tasks`` is the minimum number of join tasks.
    """
    tile_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    # Materializing gives the hot keys a known size, so Spark broadcasts them if there are few.
    hot_keys = materialize(tile_counts.filter(F.col("_tiles") > 1))
    num_tiles = F.coalesce("_tiles", F.lit(1))
    tile_id = F.pmod(F.xxhash64(*right.columns), num_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    replicated = join_aggregate(left, hot_keys, keys).select(
        *left.columns, all_tile_ids.alias("_tile")
    )
    salted = join_aggregate(right, hot_keys, keys).select(
        *right.columns, tile_id.alias("_tile")
    )
    if tasks:
        replicated, salted = (
            side.repartition(tasks, *keys, "_tile") for side in (replicated, salted)
        )
    # A broadcast join would limit parallelism to the few tasks that read a small input.
    return replicated.hint("merge").join(salted, [*keys, "_tile"]).drop("_tile")


def prune_below_min_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows below the minimum key of ``other``, since they cannot match in a join with it.

    The filter is pushed down to the Parquet scan. IDs tend to increase over time, so most of a
    long history is skipped when ``other`` is recent.
    """
    return df.filter(F.col(key) >= other.agg(F.min(key)).scalar())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_aggregate(
        left, right.select(*keys).distinct(), keys, "left_semi"
    ).select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, including keys containing a null."""
    return join_aggregate(
        left, right.select(*keys).distinct(), keys, "left_anti"
    ).select(*left.columns)
