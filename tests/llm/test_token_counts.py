"""Tests for per-section token counts, using full-text ``tokenizers`` offsets as the reference."""

import random

import pytest
from pyspark.sql import functions as F

from basketline.llm.documents import read_documents
from basketline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokens_per_line
from basketline.llm.token_counts import count_tokens, concat_fields, split_sections
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    load_reference_tokenizer,
    make_documents,
    random_text,
    records,
)
from tests.support import make_df

SECTIONED_DOCS_SCHEMA = (
    "doc_id bigint, text string, sections array<struct<start: int, end: int>>"
)


def reference_token_counts(
    offsets: list[tuple], sections: list[tuple], rule: str
) -> dict:
    counts = [0] * len(sections)
    num_crossing = 0
    num_outside = 0
    for token_start, token_end in offsets:
        overlaps = [
            min(token_end, end) - max(token_start, start) for start, end in sections
        ]
        overlapping = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        num_crossing = num_crossing + (len(overlapping) > 1)
        num_outside = num_outside + (not overlapping)
        if overlapping:
            max_overlap_idx = max(overlapping, key=overlaps.__getitem__)
            section_by_rule = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "largest_overlap": max_overlap_idx,
            }
            counts[section_by_rule[rule]] += 1
    return {
        "n_tokens": len(offsets),
        "n_crossing_tokens": num_crossing,
        "n_outside_tokens": num_outside,
        "section_tokens": counts,
    }


@pytest.mark.parametrize(
    ("file", "rule"),
    [
        (BYTE_TOKENIZER, "largest_overlap"),
        (BYTE_TOKENIZER, "last"),
        (WORD_TOKENIZER, "first"),
    ],
)
def test_token_counts_match_brute_force(spark, file, rule):
    rng = random.Random(rule)
    reference = load_reference_tokenizer(file)
    data, expected = [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, random_text(1, 60_000), *[random_text(2, 12)] * 900]
    ):
        # Sections may overlap, leave gaps, extend out of bounds, or be empty or reversed.
        starts = [
            rng.randint(-2, len(text or "") + 2) for _ in range(rng.randint(0, 6))
        ]
        sections = [(start, start + rng.randint(-1, 25)) for start in starts]
        offsets = reference.encode(text or "", add_special_tokens=False).offsets
        data.append((doc_id, text, sections))
        expected.append(
            {"doc_id": doc_id} | reference_token_counts(offsets, sections, rule)
        )
    docs = make_df(spark, SECTIONED_DOCS_SCHEMA, data).coalesce(2)
    counts_df = count_tokens(docs, file, F.col("sections"), rule)
    assert records(counts_df.drop("text", "sections")) == expected


def test_null_sections_and_bounds_get_no_tokens(spark):
    data = [(0, "one two", None), (1, "one two", [None, (None, 3), (3, 7)])]
    counts_df = count_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, data), BYTE_TOKENIZER, F.col("sections")
    )
    actual = [
        (row["section_tokens"], row["n_outside_tokens"]) for row in records(counts_df)
    ]
    assert actual == [([], 2), ([0, 0, 1], 1)]


def test_token_spanning_two_fields_is_assigned_by_largest_overlap(spark):
    data = [(0, "inter", "national"), (1, "internation", "al"), (2, None, "alone")]
    fields_df = make_df(spark, "doc_id bigint, title string, text string", data)
    concatenated_df = concat_fields(fields_df, ["title", "text"], separator="")
    counts_df = count_tokens(concatenated_df, BYTE_TOKENIZER, F.col("sections"))
    actual = [
        (row["section_tokens"], row["n_crossing_tokens"]) for row in records(counts_df)
    ]
    assert actual == [([0, 1], 1), ([1, 0], 1), ([0, 1], 0)]


def test_line_sections_cover_entire_text(spark):
    docs = make_documents(spark, [None, "é😀\n\nab", "a\n"]).withColumn(
        "sections", split_sections()
    )
    actual = [
        [tuple(section.values()) for section in sections]
        for sections in collect_column(docs, "sections")
    ]
    assert actual == [[], [("1", 0, 3), ("2", 3, 4), ("3", 4, 6)], [("1", 0, 2)]]


def test_sample_corpus_per_line_token_counts_sum_to_document_totals(spark, sample_dir):
    texts = collect_column(read_documents(spark, sample_dir("sf0.001")), "text")
    expected_totals = [
        len(encoding)
        for encoding in load_reference_tokenizer(BYTE_TOKENIZER).encode_batch(texts)
    ]
    actual = records(tokens_per_line(spark, sample_dir("sf0.001")))
    assert [row["n_tokens"] for row in actual] == expected_totals
    assert [sum(row["section_tokens"]) for row in actual] == expected_totals
