"""Vectorized 64-bit hashing of words and substrings. Hashes are deterministic across processes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidslate.llm.batches import to_byte_buffer

# The fractional part of the golden ratio. The multiplier must be odd to be invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15

IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash that hashes any slice of an array in constant time, independent of its position."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])
        self._scale = pow(HASH_BASE, -len(values), 2**64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._scale
        )


class TokenizedTexts:
    """A batch of texts tokenized into words: lowercased runs of ASCII letters, digits and non-ASCII characters.

    Text i contains words `offsets[i]` to `offsets[i + 1]` (exclusive). Texts must be valid UTF-8; nulls have no words.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        data, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE.take(data), prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, text_offsets)
        powers = np.cumprod(np.full(len(data), HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers * data, out=self._sums[1:])
        self._scales = powers[len(data) - 1 - self._starts] * pow(
            HASH_BASE, -len(data), 2**64
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first `max_bytes` bytes if given."""
        ends = (
            self._ends
            if max_bytes is None
            else np.minimum(self._ends, self._starts + max_bytes)
        )
        return mix64(
            (self._sums[ends] - self._sums[self._starts]) * self._scales
            + (max_bytes or 0)
        )
