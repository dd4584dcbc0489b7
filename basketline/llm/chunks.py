"""Chunk-level caching, so that each distinct word in a partition is tokenized once.

Byte-level tokenizers never extend a token into the space that starts the next word. A text can
therefore be split into chunks at those spaces, and concatenating the chunks' tokens gives the
tokens of the full text.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketline.llm.batches import to_list_array, get_list_offsets, get_sub_batch_slices

# Lookup table of UTF-8 lead bytes that cannot start a whitespace character.
_IS_WORD_START_BYTE = np.arange(256) > 0x20
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_CACHE_BYTES = 32 << 20
_CHUNKS_AT_ONCE = 80_000


def load_tokenizer(path: str) -> Tokenizer:
    """Load and validate a tokenizer from a JSON file, with truncation and padding disabled.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable, if set. The file
    is read on the driver; executors receive the tokenizer serialized with their tasks.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ.get("TOKENIZER_DIR", ""), path))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    ):
        raise ValueError(
            f"{path}: added tokens must not depend on the white space around them."
        )
    config = json.loads(tokenizer.pre_tokenizer.__getstate__() or "{}")
    if config.get("pretokenizers", [config])[-1].get("type") != "ByteLevel":
        raise ValueError(f"{path}: not a byte-level tokenizer.")
    sample = "One  two, 3 \n four's  (five) "
    chunks = split_into_chunks(pa.array([sample])).flatten().to_pylist()
    pre_tokenize = make_pre_tokenizer(tokenizer)
    if [word for chunk in chunks for word in pre_tokenize(chunk)] != pre_tokenize(
        sample
    ):
        raise ValueError(f"{path}: its tokens can span several words.")
    return tokenizer


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes and pre-tokenizes a text into byte-level words."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    return pre_tokenize


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of chunks that concatenate back to the original."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & _IS_WORD_START_BYTE[data[1:]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return to_list_array(np.searchsorted(chunk_offsets, text_offsets), chunks)


class ChunkCache:
    """A size-bounded cache of tokens by chunk that calls ``tokenize`` only for cache misses."""

    def __init__(self, tokenize: Callable[[list[str]], pa.ListArray]):
        self._tokenize = tokenize
        self._chunks = pa.array([], pa.string())
        self._tokens = tokenize([])

    def tokenized(self, texts: pa.Array) -> Iterator[tuple[pa.ListArray, pa.ListArray]]:
        """Yield the chunks and the tokens of each chunk for every sub-batch of ``texts``."""
        chunks = split_into_chunks(texts)
        cache_indices = to_list_array(
            get_list_offsets(chunks), self._places_of(chunks.flatten())
        )
        for row_slice in get_sub_batch_slices(texts):
            yield chunks[row_slice], self._tokens.take(
                cache_indices[row_slice].flatten()
            )

    def _places_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, tokenizing and inserting any that are missing."""
        if self._chunks.nbytes + self._tokens.nbytes > _CACHE_BYTES:
            self._chunks, self._tokens = self._chunks[:0], self._tokens[:0]
        dict_encoded = chunks.dictionary_encode()
        # Build the hash table on the batch, which is much smaller, and probe it with the cache.
        batch_indices = (
            pc.index_in(self._chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        groups = (
            misses.slice(start, _CHUNKS_AT_ONCE)
            for start in range(0, len(misses), _CHUNKS_AT_ONCE)
        )
        tokens = [
            self._tokenize(group.to_numpy(zero_copy_only=False).tolist())
            for group in groups
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._tokens = pa.concat_arrays([self._tokens, *tokens])
        # Arrow's memory pool would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
        return cache_indices[dict_encoded.indices.to_numpy()]
