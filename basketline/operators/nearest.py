"""As-of joins: match each row to the candidate with the same key that is nearest in time.

These avoid a many-to-many join of rows and candidates. Both sides are aggregated to one row per
key and second, then grouped into time buckets as wide as the tolerance. A window partition
therefore has at most ``2 * tolerance`` rows, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.operators.joins import join_aggregate


def asof_join_backward(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add the ``match`` of the latest candidate at or before each row, within ``tolerance`` seconds.

    Both sides need ``keys`` and an epoch ``second`` column. Ties resolve to the largest ``match``.
    """
    return _asof_join(df, candidates, keys, tolerance, forward=False)


def asof_join_forward(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add the ``match`` of the earliest candidate strictly after each row, within ``tolerance`` seconds.

    Both sides need ``keys`` and an epoch ``second`` column. Ties resolve to the smallest ``match``.
    """
    return _asof_join(df, candidates, keys, tolerance, forward=True)


def asof_join_next_timestamp(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add as ``match`` the first candidate timestamp at or after each row, within ``tolerance`` seconds.

    Both sides need ``keys`` and an epoch ``millis`` column. Matches in the row's own second come from
    that second's distinct timestamps (at most 1,000), and later ones from ``asof_join_forward``.
    """
    second = F.floor(F.col("millis") / 1_000)
    candidate_times = candidates.withColumns(
        {"second": second, "match": F.col("millis")}
    )
    times_by_second = candidate_times.groupBy(*keys, "second").agg(
        F.collect_set("millis").alias("times")
    )
    forward_matches = asof_join_forward(
        df.withColumn("second", second), candidate_times, keys, tolerance
    )
    same_second_match = F.array_min(F.filter("times", lambda ts: ts >= F.col("millis")))
    first_match = F.coalesce(same_second_match, "match")
    return join_aggregate(forward_matches, times_by_second, [*keys, "second"]).select(
        *df.columns,
        F.when(first_match - F.col("millis") <= tolerance * 1_000, first_match).alias(
            "match"
        ),
    )


def _asof_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    forward: bool,
) -> DataFrame:
    join_keys = [*keys, "second"]
    bucket = F.floor(F.col("second") / tolerance)
    candidate_buckets = F.array(bucket, bucket - 1 if forward else bucket + 1)
    probe_rows = df.select(
        *join_keys, bucket.alias("bucket"), F.lit(True).alias("asked")
    )
    candidate_rows = candidates.select(
        *join_keys,
        F.explode(candidate_buckets).alias("bucket"),
        F.struct("second", "match").alias("offer"),
    )

    # With one row per second, excluding the current row from the frame excludes exact matches.
    search_window = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(F.desc("second") if forward else F.asc("second"))
        .rowsBetween(Window.unboundedPreceding, -1 if forward else Window.currentRow)
    )
    tie_breaker = F.min if forward else F.max
    matches = (
        probe_rows.unionByName(candidate_rows, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys, "bucket")
        .agg(tie_breaker("offer").alias("offer"), F.bool_or("asked").alias("asked"))
        .withColumn("nearest", F.last("offer", ignorenulls=True).over(search_window))
        .filter(
            F.col("asked")
            & (F.abs(F.col("nearest.second") - F.col("second")) <= tolerance)
        )
        .select(*join_keys, "nearest.match")
    )
    return join_aggregate(df, matches, join_keys)
