"""Pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage takes the Spark session, the output of the previous stage, and the input directory.
Every stage except the last returns the ``documents`` columns and drops any others. Nulls, empty
and very long texts, ties and duplicate rows are handled as documented by each stage's operator.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm import bpe, lines, mixing, simhash, toxicity
from basketline.llm.documents import DOCUMENT_COLUMNS, read_documents
from basketline.llm.queries import WORD_TOKENIZER, toxicity_model
from basketline.scratch import materialize
from basketline.session import configure


def _load_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        _load_documents(spark, docs), toxicity_model(spark, sf_dir)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first, and drop documents this leaves blank."""
    deduped_df = lines.remove_repeated_runs(_load_documents(spark, docs))
    filtered_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate group."""
    return simhash.drop_near_duplicates(_load_documents(spark, docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Copies keep the original ``doc_id``."""
    return mixing.mix_sources(_load_documents(spark, docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, token count and a SHA-256 of the decoded text."""
    return bpe.round_trip(_load_documents(spark, docs), WORD_TOKENIZER).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
