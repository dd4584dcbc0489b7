"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import pack_documents, unpack_documents
from basketline.scratch import materialize

# Documents from heavily upsampled sources are replicated in blocks of this size.
_COPIES_PER_BLOCK = 32
# Poisson tail probability beyond this many standard deviations is negligible in double precision.
_TAIL_STDDEVS = 10
# Up to this mean, P(X = 0) = exp(-mean) is safe from underflow.
_SMALL_MEAN_THRESHOLD = 500


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target proportion and shuffle the documents.

    ``weights`` are normalized over the sources present in the data; sources without a weight are
    dropped. By default, a source's weight is its total size to the power 1 / ``temperature``, which
    upweights small sources. A document's ``size`` defaults to its character count, and the expected
    output size is ``epochs`` times the corpus size. Together these determine each source's sampling
    ``rate``. A document's copy count is Poisson-distributed with that mean and derived from a hash
    of ``seed`` and its ID, so the output is deterministic across retries and partitionings.

    Adds ``rate``, ``copy`` (one-based) and ``position``, the output sort key in [0, 1).

    A null source is treated as a separate source. Null, empty and very long texts are sampled
    normally; a null size or a size below 1 counts as 1, so every copy adds to the total size.
    Documents with a null ID are hashed by text. Rows with duplicate IDs are each counted and use
    the same random draw and positions.
    """
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("Weights must be finite and not negative.")
    if temperature <= 0 or epochs < 0:
        raise ValueError(
            "The temperature must be positive, and epochs must not be negative."
        )

    packed_df = pack_documents(
        docs,
        source=F.col("source").cast("string"),
        size=F.greatest(F.length("text") if size is None else size, F.lit(1)),
        lot=F.xxhash64(
            F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
        ),
    )
    # Materialize the rates so Spark knows their size and broadcasts them only if they are small.
    rates_df = materialize(
        _compute_sampling_rates(packed_df, weights, temperature, epochs)
    )

    def sample_blocks(source_rates_df: DataFrame) -> DataFrame:
        joined_df = packed_df.join(
            source_rates_df, F.col("source").eqNullSafe(F.col("rated_source"))
        )
        num_copies = poisson_quantile(
            _hash_to_unit_interval(F.col("lot")), F.col("rate")
        )
        counts_df = joined_df.select(
            "row", "lot", "rate", F.explode(F.array(num_copies)).alias("count")
        )
        block_starts = F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_BLOCK))
        return counts_df.filter("count > 0").withColumn(
            "first", F.explode(block_starts)
        )

    # A few documents may dominate the output. Repartition their blocks before copying to avoid skew.
    is_high_rate = F.col("rate") > _COPIES_PER_BLOCK
    blocks_df = sample_blocks(rates_df.filter(~is_high_rate)).union(
        sample_blocks(rates_df.filter(is_high_rate)).repartition("lot", "first")
    )
    block_end = F.least(F.col("first") + _COPIES_PER_BLOCK - 1, "count")
    copies_df = blocks_df.select(
        "row", "lot", "rate", F.explode(F.sequence("first", block_end)).alias("copy")
    )
    position = _hash_to_unit_interval(F.xxhash64("lot", "copy"))
    return _sort_by_position(
        unpack_documents(
            copies_df, rate=F.col("rate"), copy=F.col("copy"), position=position
        )
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    The PMF is summed from zero or, for a large mean, from a lower-tail cutoff, where the first term
    is approximated with Stirling's series.
    """
    tail_width = _TAIL_STDDEVS * F.sqrt(mean)
    low = F.when(mean > _SMALL_MEAN_THRESHOLD, F.floor(mean - tail_width)).otherwise(0)
    high = F.ceil(mean + tail_width) + _TAIL_STDDEVS
    initial_log_pmf = F.when(low == 0, -mean).otherwise(
        low * F.log(mean / low)
        + low
        - mean
        - F.log(2 * math.pi * low) / 2
        - 1 / (12 * low)
    )

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return F.struct(count.alias("k"), pmf.alias("p"), cdf.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        pmf = acc["p"] * mean / count
        next_state = make_state(count, pmf, acc["total"] + pmf)
        return F.when(acc["total"] > probability, acc).otherwise(next_state)

    initial_state = make_state(low, F.exp(initial_log_pmf), F.exp(initial_log_pmf))
    return F.aggregate(F.sequence(low + 1, high), initial_state, accumulate_cdf)["k"]


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    source, size = F.col("source"), F.col("size")
    if weights is None:
        weight = F.pow(size, 1 / temperature)
    else:
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = F.create_map(
            *(F.lit(item) for entry in named_weights.items() for item in entry)
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map.cast("map<string, double>"), source)
        )
    sizes_df = df.groupBy(source).agg(F.sum(size.cast("double")).alias("size"))
    sizes_df = materialize(sizes_df.withColumn("weight", weight))
    size_per_weight = sizes_df.agg(F.try_divide(F.sum(size), F.sum("weight"))).scalar()
    rate = epochs * size_per_weight * F.col("weight") / size
    return sizes_df.filter("weight > 0").select(
        source.alias("rated_source"), rate.alias("rate")
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _sort_by_position(df: DataFrame) -> DataFrame:
    """Sort globally. Positions are uniform, so range partitioning needs no sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (F.col("position") * num_partitions).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "position"
    )
