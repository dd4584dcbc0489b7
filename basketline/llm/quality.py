"""Quality filtering by a text's likelihood ratio between trusted documents and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
selection for language models via importance resampling" (2023). Here the log ratio is normalized by
text length and thresholded, so each decision is deterministic and independent of the others.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.batches import limit_batch_bytes, iter_sub_batches, aggregate_counts
from basketline.llm.documents import sanitize_text
from basketline.llm.terms import TokenizedTexts, hash_to_buckets

TEXT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8
_HASH_BITS = 16
# Pseudocount added to every bucket to smooth the trusted counts towards the raw corpus.
_PRIOR_COUNT = 2.0


def fit_log_ratios(docs: DataFrame, is_trusted: Column) -> np.ndarray:
    """Return each n-gram bucket's log probability ratio of trusted documents to all ``docs``.

    All documents are counted in one pass, including duplicate rows. A null ``is_trusted`` is false.
    Buckets with few observations have a log ratio near 0, as do all buckets if no text is trusted.
    """
    num_buckets = 1 << _HASH_BITS

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        flags = batch["trusted"].to_numpy()
        bin_indices = [np.zeros(0, np.int32)]
        for texts in iter_sub_batches([batch["text"]]):
            text_indices, buckets = _hash_ngrams(texts)
            bin_indices.append(buckets + num_buckets * flags[text_indices])
            flags = flags[len(texts) :]
        return np.bincount(np.concatenate(bin_indices), minlength=2 * num_buckets)

    trusted_flag = F.when(is_trusted, 1).otherwise(0)
    flagged_df = limit_batch_bytes(docs).select(
        sanitize_text().alias("text"), trusted_flag.alias("trusted")
    )
    other_counts, trusted_counts = aggregate_counts(
        flagged_df, 2 * num_buckets, count_ngrams
    ).reshape(2, num_buckets)
    corpus_counts = other_counts + trusted_counts
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add ``text`` statistics, the mean n-gram ``log_ratio``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. ``n_words`` counts words and ``word_chars`` their code
    points. ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` the words inside any repeated 8-gram.
    A text fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeated. Otherwise it is kept if its log ratio is at least
    ``min_log_ratio``. Good texts score around 0 in a clean corpus, so the default is negative.

    Rows are scored independently, including duplicates, and only ``text`` is read. Null and empty
    texts get all zeros and fail. Texts are never truncated.
    """
    metric_names = (*TEXT_STATISTICS, "log_ratio")

    @F.arrow_udf(" bigint, ".join(metric_names) + " double")
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_sub_batches(batches):
            statistics = np.array(
                [_compute_text_statistics(text) for text in texts.to_pylist()], np.int64
            )
            text_indices, buckets = _hash_ngrams(texts)
            sums = np.bincount(text_indices, log_ratios[buckets], len(texts))
            means = sums / np.maximum(
                np.bincount(text_indices, minlength=len(texts)), 1
            )
            yield pa.StructArray.from_arrays([*statistics.T, means], metric_names)

    metrics_df = limit_batch_bytes(docs).withColumn(
        "n_words", compute_metrics(sanitize_text())
    )
    metrics_df = metrics_df.withColumns(
        {name: F.col("n_words")[name] for name in metric_names}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokenized = TokenizedTexts(texts)
    text_indices, hashes = map(
        np.concatenate, zip(tokenized.whole(), tokenized.pairs(), strict=True)
    )
    return text_indices, hash_to_buckets(hashes, _HASH_BITS)


def _compute_text_statistics(text: str) -> tuple[int, ...]:
    # Use bytes because, unlike str, its methods only recognize ASCII whitespace.
    encoded = text.encode()
    words = encoded.split()
    n_spaces = len(encoded) - sum(map(len, words))
    n_symbols = len(encoded) - len(encoded.translate(None, _SYMBOLS))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[start:] for start in range(_WINDOW_WORDS))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeat_starts = [
        start for start, window in enumerate(windows) if counts[window] > 1
    ]
    return _WINDOW_WORDS + np.minimum(np.diff(repeat_starts), _WINDOW_WORDS).sum()
