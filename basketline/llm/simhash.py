"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.batches import limit_batch_bytes
from basketline.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    sanitize_text,
)
from basketline.llm.hamming import find_hamming_pairs
from basketline.operators.graph import connected_components
from basketline.operators.joins import join_aggregate
from basketline.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_BATCH_SIZE = 4_096


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle is joined with
    spaces and hashed with XXH64, seed 42. Repeated shingles count each time. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shifted_words = (
            words[start:] for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
        bit_votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
        return np.packbits(bit_votes > 0).view(np.int64)[0]

    @F.arrow_udf("bigint")
    def compute_fingerprints(contents: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(compute_fingerprint, contents.to_pylist()), np.int64)
        )

    return compute_fingerprints(sanitize_text(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the document's connected component.
    Fingerprints are deduplicated before the pair search, so each is searched for only once.

    Null and empty texts have fingerprint 0 and are linked like any other. Texts are never
    truncated, and duplicate rows are preserved. A document with a null id still connects others,
    but ``component_id`` is null only if its group has no non-null id. No other column is read.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by the smallest text
    hash, then by the smallest hash of the whole row.
    """
    # Select only the keys to drop or deduplicate. If there are few, the texts avoid a shuffle.
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc", (F.col("doc") == F.col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    packed_df = pack_documents(docs, doc=document_key())
    unique_df = packed_df.join(duplicate_keys, "doc", "left_anti")
    tied_df = packed_df.join(
        materialize(duplicate_keys.filter("stays")), "doc", "left_semi"
    )
    deduplicated_df = tied_df.groupBy("doc").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unpack_documents(unique_df.unionByName(deduplicated_df))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``doc``), ``fingerprint`` and its group's smallest key (``first``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        limit_batch_bytes(docs).select(document_key().alias("doc"), fingerprint)
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )

    components = connected_components(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    )
    component_labels = components.select(
        F.col("node").alias("fingerprint"), "component"
    )
    linked_fingerprints = materialize(
        distinct_fingerprints.join(component_labels, "fingerprint")
    )
    component_leaders = linked_fingerprints.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    leader_mapping = join_aggregate(
        linked_fingerprints, component_leaders, ["component"]
    ).select("fingerprint", "leader")
    groups = distinct_fingerprints.join(leader_mapping, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("first")
    )
    return join_aggregate(doc_fingerprints, groups, ["fingerprint"])
