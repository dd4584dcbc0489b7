"""Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to max_distance - m + 1. Any two fingerprints within max_distance are then within the
threshold in at least one partition. Each fingerprint uses the thresholds that minimize its
estimated candidate count (Qin et al., "GPH: Similarity search in Hamming space", 2018). Estimates
affect only performance: any choice of partitions and thresholds finds all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm.batches import aggregate_counts
from basketline.operators.joins import tiled_join

_FINGERPRINT_BITS = 64
# Bit partitions are split into segments of at most this many bits, each with an exact histogram.
_SEGMENT_BITS = 12
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_PROBES_PER_BATCH = 1 << 18


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair is returned once per bit partition that finds it. ``num_parts`` is the number of bit
    partitions and defaults to the cheapest choice for the input size: larger inputs use fewer,
    wider partitions. Skewed buckets are tiled so that verification is spread across many tasks.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits."
        )
    fingerprints = fingerprints.select("fingerprint")
    num_rows, correlation = _compute_bit_statistics(fingerprints)
    bit_groups = group_correlated_bits(
        correlation, num_parts or choose_partition_count(num_rows, max_distance)
    )
    partitions = _build_bit_partitions(fingerprints, bit_groups, max_distance)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _fingerprints_to_numpy(batch)
            costs = np.stack(
                [partition.costs(queries, num_rows) for partition in partitions]
            )
            for part_id, thresholds in enumerate(allocate_thresholds(costs)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    selected_queries = queries[thresholds == threshold]
                    yield from partitions[part_id].probes(
                        part_id, selected_queries, threshold
                    )

    probes_df = fingerprints.mapInArrow(
        generate_probes, "a bigint, part int, key bigint"
    )
    join_keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(int(_build_bit_mask(bits)))
            for bits in bit_groups
        )
    )
    index_df = fingerprints.select("fingerprint", F.posexplode(join_keys)).toDF(
        "b", "part", "key"
    )
    a, b = F.col("a"), F.col("b")
    is_match = (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    return (
        tiled_join(probes_df, index_df, ["part", "key"]).filter(is_match).select(a, b)
    )


def group_correlated_bits(correlation: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Greedily group correlated bit positions into ``num_parts`` evenly sized partitions.

    This confines skew to a few partitions, which a fingerprint in a hot bucket can then skip.
    """
    abs_correlation = np.abs(correlation)
    unassigned = list(range(len(abs_correlation)))
    bit_groups = []
    for slots in np.array_split(unassigned, num_parts):
        group: list[int] = []
        for _ in slots:
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(scores.argmax()))
        bit_groups.append(np.array(group))
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by partition and query.

    ``costs`` is indexed as ``[part_id, threshold + 1, query]``. Uses dynamic programming over the
    partitions: ``min_costs[budget]`` is the minimum cost of the partitions processed so far when
    their ``threshold + 1`` values sum to ``budget``.
    """
    num_parts, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_levels)[:, None]
    for part_id in range(1, num_parts):
        options = [
            min_costs[budget::-1] + costs[part_id, : budget + 1]
            for budget in range(num_levels)
        ]
        choices[part_id] = [option.argmin(axis=0) for option in options]
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(num_queries, num_levels - 1)
    allocations = np.zeros((num_parts, num_queries), np.int64)
    for part_id in reversed(range(num_parts)):
        allocations[part_id] = choices[part_id, remaining, np.arange(num_queries)]
        remaining -= allocations[part_id]
    return allocations - 1


def choose_partition_count(num_rows: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for ``num_rows`` uniformly random fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        width = _FINGERPRINT_BITS // num_parts
        probe_counts = _count_probes(width, max_distance)
        allocations = map(len, np.array_split(range(max_distance + 1), num_parts))
        return sum(probe_counts[level] for level in allocations) * (
            _PROBE_COST + num_rows / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


@dataclass(frozen=True)
class _BitPartition:
    """A group of bit positions with a distance distribution for each of its segments.

    ``shares[segment][distance, value]`` is the fraction of all fingerprints whose segment is at
    exactly that Hamming distance from the value.
    """

    bits: np.ndarray
    shares: list[np.ndarray]

    def costs(self, queries: np.ndarray, num_rows: int) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by threshold (from -1) and query."""
        num_levels = len(self.shares[0])
        distance_counts = np.zeros((num_levels, len(queries)))
        distance_counts[0] = num_rows
        for segment, distribution in zip(
            _split_into_segments(self.bits), self.shares, strict=True
        ):
            fractions = distribution[:, _extract_bits(queries, segment)]
            distance_counts = np.stack(
                [
                    (distance_counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(num_levels)
                ]
            )
        candidate_counts = np.vstack(
            [np.zeros(len(queries)), distance_counts.cumsum(axis=0)]
        )
        return (
            candidate_counts
            + _PROBE_COST * _count_probes(len(self.bits), num_levels - 1)[:, None]
        )

    def probes(
        self, part_id: int, queries: np.ndarray, threshold: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of all join keys within ``threshold`` bits of each query's own key."""
        bit_combinations = (
            combinations(self.bits, num_flips) for num_flips in range(threshold + 1)
        )
        flip_masks = np.array(
            [_build_bit_mask(bits) for combos in bit_combinations for bits in combos]
        )
        num_batches = math.ceil(queries.size * flip_masks.size / _PROBES_PER_BATCH)
        for chunk in np.array_split(queries, num_batches):
            keys = ((chunk & _build_bit_mask(self.bits))[:, None] ^ flip_masks).ravel()
            part_ids = np.full(len(keys), part_id, np.int32)
            yield pa.record_batch(
                {"a": chunk.repeat(len(flip_masks)), "part": part_ids, "key": keys}
            )


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()


def _build_bit_mask(bits: np.ndarray | tuple[int, ...]) -> np.int64:
    return np.bitwise_or.reduce(1 << np.array(bits, np.int64))


def _split_into_segments(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _SEGMENT_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits of each value and pack them into the low-order positions."""
    return sum(((values >> bit) & 1) << offset for offset, bit in enumerate(bits))


def _count_probes(width: int, max_distance: int) -> np.ndarray:
    """Count the ``width``-bit keys within each threshold from -1 to ``max_distance``."""
    return np.cumsum(
        [0.0, *(math.comb(width, num_flips) for num_flips in range(max_distance + 1))]
    )


def _compute_bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the correlation matrix of the bit positions."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        # An extra column of ones provides the row count.
        bits = np.ones((batch.num_rows, _FINGERPRINT_BITS + 1))
        bits[:, :_FINGERPRINT_BITS] = (
            _fingerprints_to_numpy(batch)[:, None] >> np.arange(_FINGERPRINT_BITS)
        ) & 1
        return (bits.T @ bits).astype(np.int64).ravel()

    counts = aggregate_counts(
        fingerprints, (_FINGERPRINT_BITS + 1) ** 2, count_cooccurrences
    ).reshape(_FINGERPRINT_BITS + 1, -1)
    num_rows = int(counts[-1, -1])
    joint_probs = counts[:_FINGERPRINT_BITS, :_FINGERPRINT_BITS] / max(num_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return num_rows, covariance / np.outer(stddev, stddev)


def _build_bit_partitions(
    fingerprints: DataFrame, bit_groups: list[np.ndarray], max_distance: int
) -> list[_BitPartition]:
    segments = [
        segment for bits in bit_groups for segment in _split_into_segments(bits)
    ]
    values = np.arange(1 << _SEGMENT_BITS)

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        segment_values = (
            _extract_bits(_fingerprints_to_numpy(batch), segment)
            for segment in segments
        )
        return np.concatenate(
            [np.bincount(x, minlength=len(values)) for x in segment_values]
        )

    def compute_distance_distribution(counts: np.ndarray) -> np.ndarray:
        distance_counts = np.zeros((max_distance + 1, len(values)))
        for flip_mask in range(len(values)):
            if flip_mask.bit_count() <= max_distance:
                distance_counts[flip_mask.bit_count()] += counts[values ^ flip_mask]
        return distance_counts / max(counts.sum(), 1)

    counts = aggregate_counts(fingerprints, len(segments) * len(values), count_values)
    distributions = map(
        compute_distance_distribution, counts.reshape(len(segments), -1)
    )
    return [
        _BitPartition(bits, [next(distributions) for _ in _split_into_segments(bits)])
        for bits in bit_groups
    ]
