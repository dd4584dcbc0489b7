"""Hashed unigram, prefix and bigram features for the text classifiers."""

import unicodedata

import numpy as np
import pyarrow as pa

from basketline.llm.batches import lengths_to_offsets

_SPACE, _LETTER, _SYMBOL = range(3)
_CHAR_CLASS_BY_CATEGORY = {
    "L": _LETTER,
    "M": _LETTER,
    "N": _LETTER,
    "P": _SYMBOL,
    "S": _SYMBOL,
}
# Unicode has no visible characters beyond its first four planes.
_CHAR_CLASSES = np.array(
    [
        _CHAR_CLASS_BY_CATEGORY.get(unicodedata.category(chr(code_point))[0], _SPACE)
        for code_point in range(0x40000)
    ],
    np.uint8,
)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _MIX_MULTIPLIER


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices using their top ``bits`` bits (at most 31)."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


class TokenizedTexts:
    """A batch of texts split into words: alphanumeric runs and runs of other visible characters.

    Each feature method returns two arrays: text indices and 64-bit hashes. A polynomial rolling
    hash is used, so the hash of any substring can be derived from one array of prefix sums.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        # Each word is located by the index just before it and the index of its last character.
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1])
        word_runs = np.flatnonzero(char_classes[boundaries[1:]])
        self._before = boundaries[word_runs]
        self._last = boundaries[word_runs + 1]
        self._sums = np.cumsum(
            code_points * _compute_powers(_HASH_BASE, len(code_points))
        )
        self._scales = _compute_powers(_HASH_BASE_INVERSE, len(code_points))[
            self._before
        ]

        word_offsets = np.searchsorted(
            self._before, lengths_to_offsets([len(s) + 1 for s in strings])
        )
        self._texts = np.repeat(np.arange(len(strings)), np.diff(word_offsets))

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word."""
        word_sums = self._sums[self._last] - self._sums[self._before]
        return self._texts, _mix_hashes(word_sums * self._scales)

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and prefix hash of every word longer than ``length``.

        A prefix is the first ``length`` characters. It hashes differently from an equal whole word.
        """
        word_indices = np.flatnonzero(self._last - self._before > length)
        before_start = self._before[word_indices]
        span_sums = self._sums[before_start + length] - self._sums[before_start]
        return self._texts[word_indices], _mix_hashes(
            ~(span_sums * self._scales[word_indices])
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every bigram. Bigrams never span two texts."""
        text_indices, hashes = self.whole()
        same_text = text_indices[1:] == text_indices[:-1]
        return (
            text_indices[1:][same_text],
            _mix_hashes(_mix_hashes(hashes[:-1]) + hashes[1:])[same_text],
        )
