"""Count document tokens and attribute them to fields or sections by character offset.

Tokenization differs at section boundaries, so encoding sections separately would not sum to the
document total. Each document is encoded once and its token spans are range-joined to its sections.
"""

import operator
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketline.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    get_list_offsets,
    lengths_to_offsets,
)
from basketline.llm.chunks import ChunkCache, load_tokenizer
from basketline.llm.documents import pack_documents, unpack_documents, sanitize_text
from basketline.llm.expressions import bind_once, running

# Sort keys for allocating a token that overlaps several sections. The section with the smallest
# key gets the token, and ties go to the lowest section index.
_ALLOCATION_RULES = {
    "largest_overlap": lambda overlap, section_idx: -overlap,
    "first": lambda overlap, section_idx: section_idx,
    "last": lambda overlap, section_idx: -section_idx,
}
_COUNT_COLUMNS = ("n_tokens", "n_crossing_tokens", "n_outside_tokens", "section_tokens")

Spans = tuple[np.ndarray, np.ndarray]


def _make_section(name: Column, start: Column, end: Column) -> Column:
    return F.struct(name.alias("name"), start.alias("start"), end.alias("end"))


def split_sections(text: Column | str = "text", boundary: str = r"(?<=\n)") -> Column:
    """Split a text into contiguous sections, named 1, 2, ..., at each match of ``boundary``.

    ``boundary`` must be a zero-width regex. By default, each section is a line plus its line break.
    """

    def build_sections(lengths: Column) -> Column:
        return F.transform(
            running(lengths, operator.add),
            lambda end, i: _make_section((i + 1).cast("string"), end - lengths[i], end),
        )

    lengths = F.transform(
        F.split(sanitize_text(text), boundary), lambda part: F.length(part)
    )
    return bind_once(F.array_remove(lengths, 0), build_sections)


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, with their spans in ``sections``. Nulls are empty."""
    values = [sanitize_text(name) for name in fields]
    sections = []
    start = F.lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(_make_section(F.lit(name), start, start + F.length(value)))
        start += F.length(value) + len(separator)
    text = F.concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": F.array(*sections)})


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sections: Column,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Add the total (``n_tokens``) and per-section (``section_tokens``) token counts of ``text``.

    ``sections`` is an array of structs with ``start`` and exclusive ``end``, in code points. A
    token that overlaps several sections is allocated to one of them by ``rule``: the section with
    the ``largest_overlap`` (the first on a tie), or the ``first`` or ``last`` listed.
    ``n_crossing_tokens`` counts those tokens, and ``n_outside_tokens`` counts tokens in no section.
    ``n_outside_tokens`` and ``section_tokens`` sum to ``n_tokens``. No special tokens are added,
    and nothing is truncated.

    Rows are processed independently, including duplicates. Null and empty texts have no tokens.
    Null ``sections`` is treated as an empty array, a section with a null bound is empty, and all
    sections are clipped to the text.
    """
    if rule not in _ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(_ALLOCATION_RULES)}.")
    tokenizer = load_tokenizer(tokenizer_file)

    @F.arrow_udf(
        "{} bigint, {} bigint, {} bigint, {} array<bigint>".format(*_COUNT_COLUMNS)
    )
    def compute_counts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(lambda chunks: _get_token_offsets(tokenizer, chunks))
        for texts, bounds in batches:
            for chunks, offsets in cache.tokenized(texts):
                yield _count_section_tokens(
                    chunks, offsets, bounds[: len(chunks)], rule
                )
                bounds = bounds[len(chunks) :]

    def get_bounds(section: Column) -> Column:
        span = F.array(section["start"], section["end"]).cast("array<bigint>")
        return F.when(F.forall(span, F.isnotnull), span).otherwise(
            F.array(F.lit(0), F.lit(0))
        )

    # The explode keeps the lambdas out of the Python UDF's arguments, where Spark fails on them.
    bounds = F.explode(
        F.array(F.coalesce(F.transform(sections, get_bounds), F.array()))
    )
    packed_df = pack_documents(limit_batch_bytes(docs), bounds=bounds)
    counts_df = packed_df.withColumn(
        "counts", compute_counts(sanitize_text("row.text"), "bounds")
    )
    return unpack_documents(
        counts_df, **{name: F.col("counts")[name] for name in _COUNT_COLUMNS}
    )


def _get_token_offsets(tokenizer: Tokenizer, chunks: list[str]) -> pa.ListArray:
    """Return each chunk's token offsets, flattened as ``[start0, end0, start1, end1, ...]``."""
    values: list[int] = []
    offsets = [0]
    for chunk in chunks:
        values += chain.from_iterable(
            tokenizer.encode(chunk, add_special_tokens=False).offsets
        )
        offsets.append(len(values))
    return to_list_array(offsets, np.array(values, np.int32))


def _count_section_tokens(
    chunks: pa.ListArray, offsets: pa.ListArray, bounds: pa.ListArray, rule: str
) -> pa.StructArray:
    """Count tokens for a batch of documents, using batch-wide offsets so one join covers all."""
    chunk_starts = lengths_to_offsets(pc.utf8_length(chunks.flatten()).to_numpy())
    chunk_token_starts = get_list_offsets(offsets) // 2
    local_offsets = offsets.flatten().to_numpy()
    base_offsets = chunk_starts[:-1].repeat(np.diff(chunk_token_starts))
    token_spans = local_offsets[0::2] + base_offsets, local_offsets[1::2] + base_offsets

    doc_starts = chunk_starts[get_list_offsets(chunks)]
    doc_token_starts = chunk_token_starts[get_list_offsets(chunks)]
    doc_idx = np.arange(len(bounds)).repeat(np.diff(get_list_offsets(bounds)))
    local_bounds = bounds.flatten().flatten().to_numpy().reshape(-1, 2).T
    section_spans = tuple(
        doc_starts[doc_idx] + np.clip(local_bounds, 0, np.diff(doc_starts)[doc_idx])
    )

    section_counts, crossing_tokens = _allocate_tokens(token_spans, section_spans, rule)
    n_tokens = np.diff(doc_token_starts).astype(np.int64)
    n_crossing = np.diff(crossing_tokens.searchsorted(doc_token_starts))
    n_outside = n_tokens - np.diff(
        lengths_to_offsets(section_counts)[get_list_offsets(bounds)]
    )
    columns = [
        n_tokens,
        n_crossing,
        n_outside,
        to_list_array(get_list_offsets(bounds), section_counts),
    ]
    return pa.StructArray.from_arrays(columns, _COUNT_COLUMNS)


def _allocate_tokens(
    token_spans: Spans, section_spans: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join sorted token spans to section spans.

    Return the token count per section and the indices of tokens that overlap several sections.
    """
    (token_starts, token_ends), (section_starts, section_ends) = (
        token_spans,
        section_spans,
    )
    first_token = token_ends.searchsorted(section_starts, side="right")
    match_counts = np.where(
        section_starts < section_ends,
        token_starts.searchsorted(section_ends) - first_token,
        0,
    )
    section_idx = np.arange(len(section_starts)).repeat(match_counts)
    token_idx = (
        np.arange(len(section_idx))
        + (first_token - lengths_to_offsets(match_counts)[:-1])[section_idx]
    )

    is_crossing = np.bincount(token_idx)[token_idx] > 1
    token_idx = token_idx[is_crossing]
    section_idx = section_idx[is_crossing]
    overlap = np.minimum(token_ends[token_idx], section_ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], section_starts[section_idx])
    order = np.lexsort(
        (section_idx, _ALLOCATION_RULES[rule](overlap, section_idx), token_idx)
    )
    crossing_tokens, best_matches = np.unique(token_idx[order], return_index=True)
    rejected_sections = np.delete(section_idx[order], best_matches)
    return (
        match_counts - np.bincount(rejected_sections, minlength=len(section_starts)),
        crossing_tokens,
    )
