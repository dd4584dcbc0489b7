"""Queries that run each operator with default settings on the ``documents`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm import bpe, licenses, lines, mixing, pii, quality, simhash, toxicity
from basketline.llm.documents import read_documents, read_labels
from basketline.llm.sketches import fingerprint_documents, sketch_to_hex
from basketline.llm.token_counts import count_tokens, split_sections

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Broadcast up to this many trusted ids (about 30 MB) to avoid shuffling the texts.
_MAX_BROADCAST_IDS = 1_000_000


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source's text by the square root of its size."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long runs of previously seen lines from each text and count the removed lines."""
    cleaned_df = lines.remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select("doc_id", "text", "n_removed_lines")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out())
    return toxicity.fit_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored_df = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, legal sentence ids and count of unknown sentences.

    Licences and sentence ids are formatted as comma-separated strings.
    """
    unknown_sentences = F.filter(
        "sentence_ids", lambda sentence_id: sentence_id == licenses.UNKNOWN
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        F.size(unknown_sentences).cast("bigint").alias("n_unknown_sentences"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_per_line(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Return each document's total and per-line token counts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, tokenizer, split_sections()).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored PII spans, with counts and a digest for the base PII kinds."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_join(F.col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k sketch and estimated distinct shingle count."""
    sketches_df = fingerprint_documents(read_documents(spark, data_dir))
    return sketches_df.select(
        "doc_id", sketch_to_hex(F.col("sketch")).alias("sketch"), "distinct_shingles"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality filter result.

    Documents labelled ``quality = 1`` form the trusted set.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    trusted_ids = (
        read_labels(spark, data_dir).filter("quality = 1").select("doc_id").distinct()
    )
    trusted_ids = trusted_ids.withColumn("trusted", F.lit(True))
    if trusted_ids.count() <= _MAX_BROADCAST_IDS:
        trusted_ids = F.broadcast(trusted_ids)
    log_ratios = quality.fit_log_ratios(
        docs.join(trusted_ids, "doc_id", "left"), F.col("trusted")
    )
    scored_df = quality.score_quality(docs, log_ratios)
    return scored_df.select(
        "doc_id", *quality.TEXT_STATISTICS, "base_failed", "kept", "log_ratio"
    )
