"""Helpers for tasks that receive texts as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_BYTES = 4 << 20
_SUB_BATCH_BYTES = 256 << 10


def limit_batch_bytes(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, regardless of text length."""
    docs.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )
    return docs


def get_sub_batch_slices(texts: pa.Array) -> list[slice]:
    """Return row slices small enough for their working arrays to fit in the CPU cache."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_rows = np.flatnonzero(np.diff(end_offsets // _SUB_BATCH_BYTES, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*start_rows, len(texts)])]


def iter_sub_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts of all batches in order, split according to ``get_sub_batch_slices``."""
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in get_sub_batch_slices(texts)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def aggregate_counts(
    df: DataFrame, num_cells: int, count_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the count arrays of length ``num_cells`` that ``count_batch`` returns for each batch.

    Each task pre-aggregates its batches and emits only the non-zero cells, which Spark then sums.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_batch, batches), np.zeros(num_cells, np.int64))
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts_df = df.mapInArrow(count_partition, "cell bigint, n bigint")
    cell_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(num_cells, np.int64)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return totals
