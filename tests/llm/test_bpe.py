"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm import bpe, chunks
from basketline.llm.documents import read_documents
from basketline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    load_reference_tokenizer,
    make_documents,
    random_text,
    records,
)
from tests.support import make_df, rows

TOKENIZERS = [WORD_TOKENIZER, BYTE_TOKENIZER]
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 30_000),
    "a" * 5_001,
    "ab" * 999,
    "=" * 777 + " " * 300 + "\n" * 9,
]


@pytest.mark.parametrize("file", TOKENIZERS)
def test_encode_and_decode_match_reference(spark, file):
    reference = load_reference_tokenizer(file)
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    docs = make_documents(spark, TEXTS)
    actual = records(bpe.decode(bpe.encode(docs, file), file))
    assert [row["ids"] for row in actual] == expected_ids
    assert [row["decoded"] for row in actual] == reference.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert records(bpe.round_trip(docs, file)) == actual


def test_byte_level_round_trip_is_lossless(spark):
    decoded = collect_column(
        bpe.round_trip(make_documents(spark, TEXTS), BYTE_TOKENIZER), "decoded"
    )
    assert decoded == [text or "" for text in TEXTS]


@pytest.mark.parametrize("file", TOKENIZERS)
def test_encode_matches_reference_for_arbitrary_batches(file, monkeypatch):
    monkeypatch.setattr(chunks, "_CACHE_BYTES", 150)
    monkeypatch.setattr(chunks, "_CHUNKS_AT_ONCE", 3)
    codec = bpe.BpeCodec(file)
    reference = load_reference_tokenizer(file)
    edge_case_strategy = st.sampled_from(
        [" ", "  ", "\n", " ", "́", "'s", "aa", "<|endoftext|>"]
    )
    text_strategy = st.lists(edge_case_strategy | st.text(max_size=3), max_size=12).map(
        "".join
    )

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(st.lists(text_strategy, max_size=4), max_size=3))
    def assert_matches_reference(batches: list[list[str]]) -> None:
        encoded = codec.encode(pa.array(["skipped", *batch])[1:] for batch in batches)
        expected = [reference.encode(text).ids for batch in batches for text in batch]
        assert [
            ids for encoded_batch in encoded for ids in encoded_batch.to_pylist()
        ] == expected

    assert_matches_reference()


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(spark):
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    partial_emoji_ids = reference.encode("😀").ids[:1]
    word_ids = reference.encode("word").ids
    data = [
        (0, None),
        (1, []),
        (2, [-1, *word_ids, None, 10**6]),
        (3, partial_emoji_ids),
    ]
    decoded_df = bpe.decode(
        make_df(spark, "doc_id bigint, ids array<int>", data), BYTE_TOKENIZER
    )
    assert collect_column(decoded_df, "decoded") == [
        "",
        "",
        "word",
        reference.decode(partial_emoji_ids),
    ]


def test_ignores_truncation_and_padding_in_tokenizer_file(tmp_path):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    texts = ["one", random_text(1, 50)]
    expected = [reference.encode(text).ids for text in texts]
    reference.enable_truncation(4)
    reference.enable_padding(length=4)
    reference.save(str(tmp_path / "short.json"))
    (ids,) = bpe.BpeCodec(str(tmp_path / "short.json")).encode([pa.array(texts)])
    assert ids.to_pylist() == expected


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="span several words"):
        bpe.BpeCodec(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="ranks before"):
        bpe.MergeTable(np.array([[2, 1, 3], [0, 1, 2]]))


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    reference = load_reference_tokenizer(WORD_TOKENIZER)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = rows(read_documents(spark, sample_dir("sf0.01")), "doc_id", "text")
    assert rows(token_digests(spark, sample_dir("sf0.01"))) == [
        build_expected_row(*doc) for doc in docs
    ]
