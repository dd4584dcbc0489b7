"""Per-group ranking and top-k that avoid sorting a large group in a single task."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_zero

# A group is considered large once it reaches a quarter of the average row count per task.
SLICES_PER_TASK = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32


def nulls_greatest_fields(*columns: str) -> list[Column]:
    """Return struct fields that sort by ``columns``, treating null as greater than any value.

    When sorted descending or passed to ``max``, the resulting struct puts nulls first.
    """
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies a small limit in each task before the shuffle, which reduces skew from hot groups.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(F.col(output_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest on ``version_cols``."""
    newest_first = [F.desc(name) for name in version_cols]
    return top_k_per_group(df, keys, newest_first, 1, "_position").drop("_position")


def rank_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    output_col: str,
    *,
    descending: bool = False,
    share_ties: bool = False,
) -> DataFrame:
    """Rank the rows of each group from 1 by ``sort_key``, or the whole table if ``keys`` is empty.

    Equivalent to ``row_number``, or ``rank`` with ``share_ties``, as a bigint. Large groups are
    range-partitioned into slices by the sort key. Each slice is ranked separately and offset by the
    row count of the preceding slices. Boundaries are sampled but do not affect the result. ``df`` is
    read several times, so materialize it if it is expensive to compute.
    """
    rank_expr = F.rank() if share_ties else F.row_number()
    order = F.desc("_order") if descending else F.asc("_order")
    keyed = df.withColumns(
        {"_group": F.struct(*keys) if keys else F.lit(0), "_order": sort_key}
    )

    boundaries = _sample_slice_boundaries(keyed)
    if not boundaries:
        position = rank_expr.over(Window.partitionBy(*keys).orderBy(order))
        return keyed.select(*df.columns, position.cast("bigint").alias(output_col))

    sliced = _assign_slices(keyed, boundaries)
    position = rank_expr.over(Window.partitionBy(*keys, "_slice").orderBy(order))
    return sliced.select(
        *df.columns,
        (_slice_row_offset(sliced, descending) + position).alias(output_col),
    )


def _sample_slice_boundaries(keyed: DataFrame) -> list[str]:
    """Sample up to ``MAX_SLICES`` evenly spaced boundaries in the large groups, as JSON strings."""
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(num_partitions * SLICES_PER_TASK, MAX_SLICES) * SAMPLES_PER_SLICE
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_order"))
    boundaries = (
        keyed.sample(sample_size / max(keyed.count(), sample_size), seed=0)
        .select(
            F.to_json(F.struct("_group", "_order")).alias("point"),
            row_number.alias("nth"),
        )
        .filter(F.col("nth") % SAMPLES_PER_SLICE == 0)
    )
    return [row.point for row in boundaries.take(MAX_SLICES)]


def _assign_slices(keyed: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add a group ID (``_large``) and slice ID (``_slice``) for large groups; both are null otherwise.

    The boundaries are embedded in the plan as a literal, so slicing is deterministic on task retry.
    """
    row_key = F.struct("_group", "_order")
    bounds_type = keyed.select(F.array(row_key)).schema[0].dataType
    bounds = F.sort_array(F.from_json(F.lit(f"[{','.join(boundaries)}]"), bounds_type))

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) < row_key, index + step
        ).otherwise(index)

    step_sizes = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]
    boundary_index = F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)
    group_id = F.nullifzero(
        F.array_position(F.array_distinct(bounds["_group"]), F.col("_group"))
    )
    # Adding the group ID keeps a group's last slice from colliding with the next group's first.
    return keyed.withColumn("_large", group_id.cast("int")).withColumn(
        "_slice", F.col("_large") + boundary_index
    )


def _slice_row_offset(sliced: DataFrame, descending: bool) -> Column:
    """Return each row's rank offset: the number of rows in the preceding slices of its group."""
    # Safe to collect: there are at most two slices per boundary.
    slice_sizes = (
        sliced.dropna(subset="_large").groupBy("_large", "_slice").count().collect()
    )
    offsets, running_totals = {}, Counter()
    for group_id, slice_id, size in sorted(slice_sizes, reverse=descending):
        offsets[slice_id] = running_totals[group_id]
        running_totals[group_id] += size
    offset_lookup = [
        offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)
    ]
    return coalesce_zero(
        F.get(F.from_json(F.lit(json.dumps(offset_lookup)), "array<bigint>"), "_slice")
    )
