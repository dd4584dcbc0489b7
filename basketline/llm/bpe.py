"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and decoding.

Instead of merging word by word, a task concatenates the uncached words of its partition, one batch
at a time, and indexes the positions of each symbol pair. Merges are applied in ascending rank
order, each vectorized over all its positions, and only the index entries of adjacent pairs are
updated.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    get_list_offsets,
    lengths_to_offsets,
)
from basketline.llm.chunks import ChunkCache, load_tokenizer, make_pre_tokenizer
from basketline.llm.documents import sanitize_text

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_UNPRINTABLE_BYTES, 0x100)
)
# Sentinel for word boundaries and for symbols that were merged into their left neighbour.
_NO_SYMBOL = 2**31 - 1


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, matching the ``tokenizers`` library.

    Special tokens are not added, but any that appear literally in a text are encoded as their ids.
    Rows are encoded independently, including duplicates, and no other column is read. Null and
    empty texts produce no tokens. No truncation or padding is applied at any text or word length.
    """
    codec = BpeCodec(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.encode(batches)

    return limit_batch_bytes(docs).withColumn("ids", encode_udf(sanitize_text()))


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, matching the ``tokenizers`` library.

    Special tokens are kept. Null and unknown ids are skipped, and a null or empty list decodes to
    an empty string. If the tokenizer has no decoder, the token strings are joined with spaces.
    """
    codec = BpeCodec(tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return limit_batch_bytes(encoded_df).withColumn(
        "decoded", decode_udf(F.coalesce("ids", F.array()))
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``encode`` and ``decode`` in one UDF, avoiding a transfer to the JVM in between."""
    codec = BpeCodec(tokenizer_file)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    result_df = limit_batch_bytes(docs).withColumn(
        "ids", round_trip_udf(sanitize_text())
    )
    return result_df.withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


class MergeTable:
    """A tokenizer's merge ``rules`` in rank order, as (left, right, merged) symbol ids."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        ranks = np.arange(len(rules))
        producing_rank = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(producing_rank, rules[:, 2], ranks)
        if (producing_rank[rules[:, :2]] >= ranks[:, None]).any():
            raise ValueError("A merge rule ranks before one that makes its parts.")
        keys = _pack_pair_keys(rules[:, 0], rules[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = _pack_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]


class PairIndex:
    """A doubly linked list of symbols, with the positions of mergeable pairs indexed by rank.

    The index may hold stale positions from earlier merges; they are skipped when their rank is
    processed.
    """

    def __init__(self, symbols: np.ndarray, table: MergeTable):
        self._symbols, self._table = symbols, table
        self._next = np.arange(len(symbols)) + 1
        self._previous = np.arange(len(symbols)) - 1
        self._positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._active_ranks: list[int] = []
        self._enter(np.arange(len(symbols) - 1))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, each at the position of its first byte."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._merge(
                np.concatenate(self._positions.pop(rank)), *self._table.rules[rank]
            )
        return self._symbols

    def _enter(self, positions: np.ndarray) -> None:
        has_rule, ranks = self._table.find(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[has_rule][order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        group_bounds = pairwise([*starts.tolist(), len(positions)])
        for rank, (start, end) in zip(
            ranks[starts].tolist(), group_bounds, strict=True
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols, next_pos = self._symbols, self._next
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _NO_SYMBOL
        next_pos[positions] = next_pos[right_positions]
        self._previous[next_pos[positions]] = positions
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting with the leftmost."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


class BpeCodec:
    """Byte-level BPE encoder and decoder for tasks. ``tokenizers`` only does pre-tokenization."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path}: not a plain BPE model.")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path}: decoder {decoder} is not supported.")

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._table = MergeTable(np.array(rules, np.int64).reshape(-1, 3))
        self._inner, self._final = np.zeros((2, max(_CODE_POINT_TO_BYTE) + 1), np.int64)
        for code_point in _CODE_POINT_TO_BYTE:
            self._inner[code_point], self._final[code_point] = (
                vocab[chr(code_point)],
                vocab[chr(code_point) + suffix],
            )

        self._split = make_pre_tokenizer(tokenizer)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def token_to_bytes(token: str) -> bytes:
            return (
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if decoder
                else token.encode()
            )

        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._joiner = b"" if decoder else b" "

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of a partition's texts in order, one sub-batch at a time."""
        cache = ChunkCache(self._encode_chunks)
        for texts in batches:
            for chunks, tokens in cache.tokenized(texts):
                yield _concat_lists(tokens, get_list_offsets(chunks))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        # Viewed as unsigned, every out-of-range id is clamped to the last entry, which is null.
        flat_ids = (
            ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy().view(np.uint64)
        )
        token_bytes = self._spellings.take(
            np.minimum(flat_ids, len(self._spellings) - 1)
        )
        null_indices = np.flatnonzero(
            token_bytes.is_null().to_numpy(zero_copy_only=False)
        )
        offsets = get_list_offsets(ids) - null_indices.searchsorted(
            get_list_offsets(ids)
        )
        tokens = to_list_array(offsets, token_bytes.drop_null())
        joined = pc.binary_join(tokens, self._joiner).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks, keying added tokens by id so they cannot collide with identical words."""
        words: list[str | int] = []
        offsets = [0]
        for chunk in chunks:
            for segment in self._around_added.split(chunk):
                words += (
                    [self._added[segment]]
                    if segment in self._added
                    else self._split(segment)
                )
            offsets.append(len(words))

        added_ids = list(self._added.values())
        word_to_index = {
            word: index for index, word in enumerate(dict.fromkeys(added_ids + words))
        }
        added_tokens = pa.array(
            [[token_id] for token_id in added_ids], pa.list_(pa.int32())
        )
        tokens = pa.concat_arrays(
            [added_tokens, self._encode_words(list(word_to_index)[len(added_ids) :])]
        )
        return _concat_lists(
            tokens.take(np.fromiter(map(word_to_index.get, words), np.int64)), offsets
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        code_points = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-32-le"), np.uint32
        )
        boundaries = lengths_to_offsets([len(word) + 1 for word in words])
        symbols = self._inner[code_points]
        word_ends = boundaries[1:] - 1
        symbols[word_ends], symbols[boundaries] = (
            self._final[code_points[word_ends]],
            _NO_SYMBOL,
        )

        symbols = PairIndex(symbols, self._table).merge_all()
        token_positions = np.flatnonzero(symbols != _NO_SYMBOL)
        return to_list_array(
            token_positions.searchsorted(boundaries),
            symbols[token_positions].astype(np.int32),
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | list[int]) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return to_list_array(get_list_offsets(lists)[offsets], lists.flatten())
