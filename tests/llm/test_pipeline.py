"""End-to-end tests for the corpus pipeline. The toxic term is a made-up word."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketline.llm.documents import DOCUMENT_COLUMNS, DOCUMENTS_SCHEMA
from basketline.llm.queries import WORD_TOKENIZER
from basketline.scratch import materialize
from tests.llm.corpus import (
    load_reference_tokenizer,
    make_edge_case_documents,
    random_text,
)
from tests.support import make_df, rows

CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(1_000, 1_100)}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 80)} snorf" for doc_id in range(2_000, 2_030)
}
COPY, QUOTING, REWRAPPED = 3_000, 3_001, 3_002
DERIVED_DOCS = {
    COPY: CLEAN_DOCS[1_000],
    QUOTING: f"{random_text(QUOTING, 30)}\n{CLEAN_DOCS[1_001]}",
    REWRAPPED: CLEAN_DOCS[1_002].replace(" ", "\n", 1),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DERIVED_DOCS
    data = [(doc_id, text, "en", "forum", len(text)) for doc_id, text in texts.items()]
    docs = make_df(spark, DOCUMENTS_SCHEMA, data).union(make_edge_case_documents(spark))
    docs.coalesce(2).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def after(spark, folder) -> dict:
    """Return each stage's output, given extra input columns that collide with internal names."""
    extra_cols = {
        name: F.lit("extra")
        for name in ("score", "row", "doc", "copy", "ids", "n_tokens")
    }
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs.withColumns(extra_cols), folder))
        stage_outputs[name] = docs.toArrow()
    return stage_outputs


def test_each_stage_takes_effect_and_retains_clean_documents(after):
    def get_forum_texts(stage: str) -> dict:
        stage_rows = rows(after[stage], "doc_id", "text", "source")
        return {
            doc_id: text for doc_id, text, source in stage_rows if source == "forum"
        }

    quote_removed = {QUOTING: random_text(QUOTING, 30)}
    assert get_forum_texts("toxicity") == CLEAN_DOCS | DERIVED_DOCS
    assert get_forum_texts("line_dedup") == CLEAN_DOCS | quote_removed | {
        REWRAPPED: DERIVED_DOCS[REWRAPPED]
    }
    assert get_forum_texts("simhash_near_dedup") == CLEAN_DOCS | quote_removed

    deduped_rows = rows(after["simhash_near_dedup"])
    assert len(deduped_rows) == len(set(deduped_rows))
    assert all(
        n_chars == (text and len(text)) for _, text, _, _, n_chars in deduped_rows
    )
    mixed_rows = rows(after["source_mixing"])
    assert set(mixed_rows) <= set(deduped_rows) and len(set(mixed_rows)) < len(
        mixed_rows
    )


def test_intermediate_stages_return_document_columns(after):
    assert {tuple(table.column_names) for table in list(after.values())[:-1]} == {
        DOCUMENT_COLUMNS
    }


def test_run_returns_tokenized_mixture(spark, folder, after):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows(after["source_mixing"], "doc_id", "text")
    ]
    actual = rows(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()
