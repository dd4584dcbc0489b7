"""Tests for deduplicating runs of lines."""

import random

import pytest

from basketline.llm.lines import TEXTS_WITHOUT_REPEATED_RUNS_SQL, remove_repeated_runs
from basketline.llm.queries import texts_without_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    random_text,
    records,
)
from tests.support import assert_matches_sql, make_df, rows


def reference_line_dedup(
    texts: list[str | None], min_lines: int, min_chars: int
) -> list[str | None]:
    """Deduplicate by brute force: track every run meeting either threshold and remove repeats."""
    seen_runs, deduped_texts = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip(" \t\r") for i in nonblank_indices[start : end + 1]
                )
                if run in seen_runs:
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    seen_runs.add(run)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        deduped_texts.append(text and "\n".join(remaining_lines))
    return deduped_texts


def test_removes_duplicate_runs_and_paragraphs_but_keeps_short_repeats(spark):
    paragraph = random_text(1, 51)
    texts = [
        f"Home\nAbout\nContact\nImprint\n{paragraph}\nThanks",
        "News\n Home\r\n\nAbout\nContact\nImprint\n\nThanks",
        f"Home\nAbout\nShop\n{paragraph}",
        "again\n" * 6 + "done",
        paragraph,
    ]
    actual = records(remove_repeated_runs(make_documents(spark, texts)))
    assert [
        (row["text"], row["n_removed_lines"], row["removed_runs"]) for row in actual
    ] == [
        (texts[0], 0, []),
        ("News\n\nThanks", 5, [{"first": 1, "last": 5}]),
        ("Home\nAbout\nShop", 1, [{"first": 3, "last": 3}]),
        ("again\ndone", 5, [{"first": 1, "last": 5}]),
        ("", 1, [{"first": 0, "last": 0}]),
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, 100), (3, 12), (6, 25), (4, 10_000)]
)
def test_winnowing_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        "a ",
        "b",
        "cc",
        "dé😀",
        "a line of some length",
        *map(str, range(4)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [
        rng.choice(texts)[5:40] + rng.choice(texts)[10:] for _ in range(40)
    ] + EDGE_CASE_TEXTS
    actual = collect_column(
        remove_repeated_runs(make_documents(spark, texts), min_lines, min_chars), "text"
    )
    assert actual == reference_line_dedup(texts, min_lines, min_chars) != texts


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    run = "a\nb\nc"
    data = [(None, f"{run}\nx"), (4, run), (4, run), (5, f"y\n{run}"), (5, f"z\n{run}")]
    deduped_df = remove_repeated_runs(
        make_df(spark, "doc_id bigint, text string", data)
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "x"),
        (4, run),
        (4, run),
        (5, "y"),
        (5, "z"),
    ]


def test_sample_corpus_dedup_matches_reference_sql(spark, sample_dir):
    actual = texts_without_repeated_runs(spark, sample_dir("sf0.01")).toArrow()
    assert_matches_sql(actual, TEXTS_WITHOUT_REPEATED_RUNS_SQL, sample_dir("sf0.01"))
    assert any(actual["n_removed_lines"].to_pylist())
