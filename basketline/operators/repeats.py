"""Expand counts into repeated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1_024


def repeat_rows(df: DataFrame, count: Column, max_count: int) -> DataFrame:
    """Repeat each row ``count`` times, where ``count`` is between 1 and ``max_count``.

    If ``max_count`` is too large for a single task, the work is first repartitioned in blocks.
    """
    if max_count > BLOCK_ROWS:
        block_starts = F.explode(F.sequence(F.lit(1), count, F.lit(BLOCK_ROWS)))
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.withColumn("_first", block_starts).repartition(num_partitions)
        count = F.least(count - F.col("_first") + 1, F.lit(BLOCK_ROWS))
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), count))).drop(
        "_first", "_copy"
    )
