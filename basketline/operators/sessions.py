"""Sessionization: group activity into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` seconds apart, summing ``sum_cols``.

    An interval spans ``start`` to ``end`` in epoch seconds. It may be a single event or a previously
    merged session, so sessions can be extended incrementally with batches in any order.

    Intervals that start in the same ``max_gap``-wide bucket always share a session and are merged
    before the shuffle. The per-key window therefore sees at most one row per bucket, not per event.
    """

    def merge_intervals(df: DataFrame, group_id: Column) -> DataFrame:
        return (
            df.withColumn("_label", group_id)
            .groupBy(*keys, "_label")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            .drop("_label")
        )

    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    buckets = merge_intervals(intervals, F.floor(F.col("start") / max_gap))
    flagged = buckets.withColumn(
        "_after_pause", F.col("start") - prev_max_end > max_gap
    )
    return merge_intervals(flagged, F.count_if("_after_pause").over(window))
