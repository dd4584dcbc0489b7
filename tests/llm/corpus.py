"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from basketline.llm.documents import DOCUMENTS_SCHEMA
from tests.support import make_df

# Edge cases for splitting, case folding, Unicode normalization and character counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "One two",
    "  leading and trailing  ",
    "tab\tvertical\x0bfeed\x0creturn\rline\nend",
    "no break em\u0085next\x1cfile line 　wide",
    "ÉCOLE école école ΟΔΟΣ İstanbul STRAßE ́alone",
    "emoji 😀😀 👨‍👩‍👧 flags 🇪🇸 and 𝔤𝔬𝔱𝔥𝔦𝔠",
    "中文没有空格。日本語のテキスト、한국어 텍스트",
    "nul\0inside ﻿mark �",
    "it's they'll I'M 'quoted' 3.14159 1,000,000 a-b_c #*$%&|<>",
    "<|endoftext|>a<|startoftext|> <|endoftext|> <|ENDOFTEXT|> <|endof",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "an"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, using each text's index as its ``doc_id``."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, duplicate rows and IDs, and a very long text."""
    duplicate_row = (100, random_text(1, 60), "en", "web", 1)
    data = [
        *(
            (doc_id, text, "en", "web", 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        duplicate_row,
        duplicate_row,
        (100, random_text(2, 60), None, "books", None),
        (None, random_text(3, 60), "en", None, -1),
        (None, None, None, None, None),
        (
            -(2**63),
            "\n".join(random_text(seed, 10) for seed in range(10, 6_000)),
            "en",
            "books",
            5,
        ),
        (2**63 - 1, "x" * 20_000, "en", "web", 7),
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, data)


def load_reference_tokenizer(filename: str) -> Tokenizer:
    """Load a public tokenizer from ``TOKENIZER_DIR`` with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
