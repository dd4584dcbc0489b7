"""Test every operator on nulls, duplicates, extreme texts, column collisions and empty input."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm import (
    bpe,
    licenses,
    lines,
    mixing,
    pii,
    quality,
    simhash,
    sketches,
    toxicity,
)
from basketline.llm.queries import BYTE_TOKENIZER
from basketline.llm.token_counts import count_tokens, split_sections
from tests.llm.corpus import make_edge_case_documents

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    """row doc size lot count first rate Copy position weight rated_source fingerprint
    component_id lines removed n_removed_lines removed_runs label terms Score predicted licenses
    sentence_ids ids decoded bounds counts n_tokens section_tokens spans sketch distinct_shingles
    trusted n_words log_ratio base_failed kept a.b""".split()
)


def score_toxicity(docs: DataFrame) -> DataFrame:
    labels_df = docs.select("doc_id", (F.col("source") == "books").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels_df))


OPERATORS = {
    "mixing": lambda docs: mixing.mix_sources(docs, size=F.lit(1), epochs=3),
    "simhash": simhash.near_duplicate_groups,
    "lines": lines.remove_repeated_runs,
    "toxicity": score_toxicity,
    "licenses": licenses.scan_licenses,
    "bpe": lambda docs: bpe.round_trip(docs, BYTE_TOKENIZER),
    "token_counts": lambda docs: count_tokens(docs, BYTE_TOKENIZER, split_sections()),
    "pii": lambda docs: pii.redact_pii(pii.detect_pii(docs)),
    "sketches": sketches.fingerprint_documents,
    "quality": lambda docs: quality.score_quality(
        docs, quality.fit_log_ratios(docs, F.col("source") == "books")
    ),
}


@pytest.fixture(scope="module")
def run_case(spark):
    baseline_df = make_edge_case_documents(spark)
    clashing_df = baseline_df.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )
    input_dfs = baseline_df, clashing_df, baseline_df.limit(0)
    return lambda name: [OPERATORS[name](docs).toArrow() for docs in input_dfs]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, outcome, name):
    baseline, clashing, empty = outcome
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)
    if name != "mixing":
        assert baseline.num_rows == make_edge_case_documents(spark).count()

    assert sorted(
        map(repr, clashing.select(baseline.column_names).to_pylist())
    ) == sorted(map(repr, baseline.to_pylist()))
    if name != "simhash":
        passthrough_cols = [
            col for col in CLASHING_NAMES if col.lower() not in baseline.column_names
        ]
        assert clashing.drop(baseline.column_names).to_pylist()[0] == dict.fromkeys(
            passthrough_cols, "extra"
        )
