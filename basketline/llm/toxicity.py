"""Score toxicity with a factorization machine over hashed terms.

A term is a lowercased word or word prefix. Prefixes let the model generalize from an insult to its
inflections. In addition to per-term weights, the model learns pairwise interactions, such as a
harsh word occurring with the mention of a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.batches import to_list_array, limit_batch_bytes, iter_sub_batches
from basketline.llm.documents import sanitize_text
from basketline.llm.factorization import FactorizationMachine, SparseFeatureMatrix
from basketline.llm.sketches import sketch
from basketline.llm.terms import TokenizedTexts, hash_to_buckets
from basketline.operators.ranking import latest_per_key
from basketline.scratch import materialize

DEFAULT_THRESHOLD = 0.3
_HASH_BITS = 31
_PREFIX_LENGTHS = range(3, 8)
_SKETCH_SIZE = 16
# About one term in 100,000 reaches this G statistic by chance.
_MIN_G_STATISTIC = 20
# A term with no signal on its own may still matter in an interaction. To learn that without
# overfitting, it must be both present in and absent from at least this count and share of examples.
_COMMON_EXAMPLES, _COMMON_SHARE = 150, 0.25
# A rare term qualifies with a lower document-level G statistic if its occurrences are mostly in
# toxic texts and reach the occurrence-level G statistic. Term frequency is capped per text so that
# a repeated line cannot dominate.
_MIN_RARE_ASSOCIATION = 8
_MIN_USE_ASSOCIATION = 25
_SATURATING_USES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization ``machine`` and its vocabulary of hashed ``terms``, in feature order."""

    terms: pa.Array
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, ignoring term frequency and position."""

        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_sub_batches(batches):
                features = _lookup_term_indices(
                    *_extract_terms(texts), len(texts), self.terms
                )
                yield pa.array(
                    self.machine.probabilities(SparseFeatureMatrix(features))
                )

        return predict_toxicity(sanitize_text(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 1024,
    rank: int = 4,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash. Spark selects up to ``max_terms``
    terms most strongly associated with the label. The model, with ``rank`` factors per term, is
    then fitted on the driver, on a table whose size is bounded by those two limits.

    Null ids and labels are ignored. A duplicated id is one example, toxic if any of its labels is.
    Exact and near duplicates with the same label also count as one example. With no training
    examples, all scores are low.
    """
    labels_by_doc = labels.filter(
        "doc_id IS NOT NULL AND int(toxic) IN (0, 1)"
    ).groupBy("doc_id")
    sampled_labels = labels_by_doc.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @F.arrow_udf("term array<int>, uses array<tinyint>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _count_terms_per_text(*_extract_terms(texts), len(texts))
            for texts in iter_sub_batches(batches)
        )

    texts_df = limit_batch_bytes(docs).select("doc_id", sanitize_text().alias("text"))
    examples = texts_df.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id",
        "label",
        F.xxhash64("text").alias("text_hash"),
        sketch("text", _SKETCH_SIZE).alias("sketch"),
        count_terms("text").alias("terms"),
    )
    examples = _deduplicate_examples(examples)
    vocabulary = _select_vocabulary(examples, max_terms)

    @F.arrow_udf("array<int>")
    def encode_features(term_lists: pa.Array) -> pa.Array:
        text_indices = pc.list_parent_indices(term_lists).to_numpy()
        return _lookup_term_indices(
            text_indices, term_lists.flatten(), len(term_lists), vocabulary
        )

    train_data = examples.select(
        "text_hash", "label", encode_features("terms.term").alias("features")
    )
    train_data = train_data.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    features = train_data["features"].combine_chunks()
    targets = train_data["label"].to_numpy()
    return ToxicityModel(
        vocabulary, FactorizationMachine.fit(features, targets, len(vocabulary), rank)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``score`` of ``text`` and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    Rows are scored independently, including duplicates, and only ``text`` is read. Null and empty
    texts score the same as a text with no vocabulary terms. Texts are never truncated.
    """
    scored_df = limit_batch_bytes(docs).withColumn("score", model.score())
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0, unchanged."""
    return limit_batch_bytes(docs).filter(model.score() < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence."""
    tokenized = TokenizedTexts(pc.utf8_lower(texts))
    feature_groups = [tokenized.whole(), *map(tokenized.beginnings, _PREFIX_LENGTHS)]
    text_indices, hashes = map(np.concatenate, zip(*feature_groups, strict=True))
    return text_indices, hash_to_buckets(hashes, _HASH_BITS)


def _count_terms_per_text(
    text_indices: np.ndarray, term_ids: np.ndarray, n_texts: int
) -> pa.StructArray:
    """Return each text's distinct terms (``term``) and their capped frequencies (``uses``)."""
    keys, counts = np.unique(text_indices << _HASH_BITS | term_ids, return_counts=True)
    offsets = keys.searchsorted(np.arange(n_texts + 1) << _HASH_BITS)
    terms = to_list_array(offsets, (keys % (1 << _HASH_BITS)).astype(np.int32))
    counts = to_list_array(
        offsets, np.minimum(counts, _SATURATING_USES).astype(np.int8)
    )
    return pa.StructArray.from_arrays([terms, counts], ["term", "uses"])


def _lookup_term_indices(
    text_indices: np.ndarray,
    term_hashes: np.ndarray | pa.Array,
    n_texts: int,
    vocabulary: pa.Array,
) -> pa.ListArray:
    """Return the ``vocabulary`` indices of each text's distinct terms, skipping unknown terms."""
    term_indices = pc.index_in(term_hashes, vocabulary).fill_null(-1).to_numpy()
    return _count_terms_per_text(
        text_indices[term_indices >= 0], term_indices[term_indices >= 0], n_texts
    ).field("term")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per id, dropping any whose ``sketch`` mostly repeats earlier ones.

    Sketches are compared within a label. In a large cluster of near duplicates, every word would
    appear associated with the cluster's label and crowd out the predictive terms. Only row ids are
    shuffled here, not the terms.
    """
    examples = materialize(
        examples.withColumn("number", F.monotonically_increasing_id())
    )
    example_key = F.struct("text_hash", "number", F.size("sketch").alias("shingles"))
    unique_examples = (
        latest_per_key(examples, ["doc_id"], ["text_hash", "number"])
        .select(
            "label",
            example_key.alias("example"),
            F.explode_outer("sketch").alias("shingle"),
        )
        .groupBy("label", "shingle")
        .agg(F.min("example").alias("first"))
        .groupBy("first")
        .count()
        .filter(2 * F.col("count") >= F.col("first.shingles"))
    )
    # Safe to broadcast: at most one row id remains per sampled doc_id.
    return examples.join(
        F.broadcast(materialize(unique_examples.select("first.number"))), "number"
    )


def _select_vocabulary(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms by G statistic: significant first, then common, then rare toxic terms."""
    label = F.col("label")
    example_uses = F.aggregate("terms.uses", F.lit(0), lambda acc, x: acc + x)
    n_examples, n_toxic, total_uses, total_toxic_uses = (
        examples.select("label", example_uses.alias("uses"))
        .agg(F.count("*"), F.sum(label), F.sum("uses"), F.sum(label * F.col("uses")))
        .fillna(0)
        .first()
    )

    doc_freq = F.count("*")
    term_freq = F.sum("uses")
    toxic_term_freq = F.sum(label * F.col("uses"))
    association = _g_statistic(F.sum(label), doc_freq, n_toxic, n_examples)
    is_common = F.least(doc_freq, n_examples - doc_freq) >= max(
        _COMMON_EXAMPLES, _COMMON_SHARE * n_examples
    )
    is_frequent_in_toxic = (
        (association >= _MIN_RARE_ASSOCIATION)
        & (2 * toxic_term_freq >= term_freq)
        & (
            _g_statistic(toxic_term_freq, term_freq, total_toxic_uses, total_uses)
            >= _MIN_USE_ASSOCIATION
        )
    )
    top_terms = (
        examples.select("label", F.inline(F.arrays_zip("terms.term", "terms.uses")))
        .groupBy("term")
        .agg(
            association.alias("association"),
            ((association >= _MIN_G_STATISTIC) | is_common).alias("proven"),
            is_frequent_in_toxic.alias("insistent"),
        )
        .filter("proven OR insistent")
        .orderBy(F.desc("proven"), F.desc("association"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.int32())


def _g_statistic(
    term_toxic: Column, term_total: Column, corpus_toxic: int, corpus_total: int
) -> Column:
    """Compute the G statistic for independence of a term and the toxic label from their counts."""

    def weighted_entropy(toxic_count: Column, count: Column) -> Column:
        total_nlogn, *class_nlogns = (
            n * F.log(F.greatest(n, F.lit(1)))
            for n in (count, toxic_count, count - toxic_count)
        )
        return total_nlogn - sum(class_nlogns)

    return 2 * (
        weighted_entropy(F.lit(corpus_toxic), F.lit(corpus_total))
        - weighted_entropy(term_toxic, term_total)
        - weighted_entropy(corpus_toxic - term_toxic, corpus_total - term_total)
    )
