"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes, a uniform sample of a text's
shingles (Broder, 1997). A sketch with fewer than ``k`` hashes is complete and gives exact results.
Sketches are comparable only if they were built with the same ``k`` and shingle length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm.documents import sanitize_text
from basketline.llm.expressions import bind_once, index_range

# Gives a standard error of at most 0.044 for Jaccard similarity and 9% for the shingle count.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's bottom-k sketch. Words are split on whitespace and compared exactly.

    A text shorter than ``shingle_words`` forms a single shingle. A text with no words has an empty
    sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "A sketch holds two hashes or more, of shingles of one word or more."
        )

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(word_hashes, start + offset) for offset in range(shingle_words))
            )

        n_shingles = F.greatest(
            F.size(word_hashes) - shingle_words + 1,
            F.least(F.size(word_hashes), F.lit(1)),
        )
        return F.transform(
            index_range(n_shingles),
            lambda start: F.shiftrightunsigned(hash_shingle(start), 1),
        )

    words = F.regexp_extract_all(sanitize_text(text), F.lit(r"\S+"), 0)
    hashes = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
    return _bottom_k(F.array_distinct(hashes), k)


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return _bottom_k(F.array_union(left, right), k)


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the hash value up to which a sketch contains every shingle of its text."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(2**63 - 1))


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count from the k-th smallest hash."""
    estimate = (k - 1) * float(2**63) / _sketch_threshold(hashes, k)
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(estimate)


def _overlap_fraction(sample: Column, left: Column, right: Column, k: int) -> Column:
    """Return the fraction of ``sample`` in both sketches, up to the lower of their thresholds."""
    threshold = F.least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    sample_size = bind_once(
        threshold, lambda limit: F.size(F.filter(sample, lambda value: value <= limit))
    )
    return F.try_divide(F.size(F.array_intersect(left, right)), sample_size)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    return F.coalesce(
        _overlap_fraction(F.array_union(left, right), left, right, k), F.lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 if ``query`` is empty.

    Precision drops as the reference text grows relative to the query text. The result is null if
    every hash in ``query`` is above the threshold of the ``reference`` sketch.
    """
    return F.when(F.size(query) == 0, 1.0).otherwise(
        _overlap_fraction(query, query, reference, k)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame,
    versions: Sequence[str] = (),
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the ``sketch`` of ``text`` and its estimated number of ``distinct_shingles``.

    ``versions`` lists other text columns to compare with ``text``. Each adds ``<name>_sketch``,
    ``<name>_resemblance`` (Jaccard similarity) and ``<name>_containment`` (the fraction of ``text``
    found in that version).

    Rows are processed independently, including duplicates, and no other column is read. Equal texts
    have equal sketches, and null or empty texts have an empty sketch. Texts are never truncated.
    """
    source_columns = {"sketch": "text"} | {f"{name}_sketch": name for name in versions}
    sketches_df = docs.withColumns(
        {
            sketch_col: sketch(text_col, k, shingle_words)
            for sketch_col, text_col in source_columns.items()
        }
    )
    text_sketch = F.col("sketch")
    estimates = {"distinct_shingles": distinct_shingles(text_sketch, k)}
    for name in versions:
        estimates[f"{name}_resemblance"] = estimate_jaccard(
            text_sketch, F.col(f"{name}_sketch"), k
        )
        estimates[f"{name}_containment"] = estimate_containment(
            text_sketch, F.col(f"{name}_sketch"), k
        )
    return sketches_df.withColumns(estimates)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge ``sketch``, e.g. across a book's chapters or a whole source.

    Null keys form their own group. Duplicate, null and empty sketches have no effect. Each task
    emits only its ``k`` smallest hashes per group, so groups can be arbitrarily large.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    )
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged_df.select("key.*", "sketch")
