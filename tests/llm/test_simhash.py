"""Tests for SimHash fingerprints, the Hamming-distance join and near-duplicate grouping."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from basketline.llm import hamming
from basketline.llm.documents import read_documents
from basketline.llm.queries import simhash_groups
from basketline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import make_df, rows


def plain_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return {doc_id: min(members) for doc_id, members in components.items()}


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(spark):
    # Each text extends the previous one, so some documents are only connected transitively.
    chained_texts = [random_text(1, 400 + i) for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *chained_texts,
        chained_texts[0].upper().replace("É", "é"),
        *[random_text(2, 30)] * 40,
    ]
    texts.append(random_text(3, 9_000))
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    groups = reference_groups(fingerprints)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2 for a, b in groups.items()
    )
    assert rows(near_duplicate_groups(make_documents(spark, texts))) == [
        (doc_id, signed(fingerprint), groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    docs = rows(read_documents(spark, sample_dir("sf0.001")), "doc_id", "text")
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in docs}
    groups = reference_groups(fingerprints)
    assert rows(simhash_groups(spark, sample_dir("sf0.001"))) == [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize(
    ("distance", "parts"), [(0, None), (2, None), (2, 2), (4, 3), (1, 5)]
)
def test_hamming_join_finds_all_pairs_with_skewed_buckets(spark, distance, parts):
    rng = random.Random(distance)

    def flip_random_bits(center: int, bit_width: int) -> int:
        return center ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), rng.randint(0, 4))
        )

    centers = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        flip_random_bits(center, 64)
        for center in [0, 2**64 - 1, *centers]
        for _ in range(8)
    }
    fingerprints |= {flip_random_bits(centers[0], 64) for _ in range(900)}
    fingerprints |= {centers[1] ^ rng.getrandbits(14) for _ in range(400)}
    expected = {
        (signed(a), signed(b))
        for a, b in combinations(sorted(fingerprints, key=signed), 2)
        if (a ^ b).bit_count() <= distance
    }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    assert (
        set(rows(hamming.find_hamming_pairs(fingerprints_df, distance, parts)))
        == expected
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query in range(50):
        optimal = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )
        assert tuple(thresholds[:, query] + 1) == optimal


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = hamming.group_correlated_bits(
        np.where(cluster_ids[:, None] == cluster_ids, -0.9, 0.01), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        hamming.choose_partition_count(corpus_size, 2)
        for corpus_size in (10**6, 10**10)
    ] == [3, 2]


def test_drop_near_duplicates_keeps_exactly_one_row_per_group(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    text_c = random_text(3, 50)
    data = [
        *[(7, text_a, "a"), (3, text_a, "b"), (None, text_a, "c")],
        *[(7, text_b, "d"), (7, text_b, "d"), (9, text_b, "e")],
        *[(None, text_c, "f"), (None, text_c, "f"), (5, None, "g"), (6, " ", "h")],
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string, first string", data)
    )
    assert rows(deduped_df, "doc_id", "first") == [
        (None, "f"),
        (3, "b"),
        (5, "g"),
        (7, "d"),
    ]
