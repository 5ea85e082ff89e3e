"""Vectorized 64-bit hashing of words and shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))


class Words(NamedTuple):
    """Word offsets for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i+1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = _NOT_BLANK) -> "Words":
        """Lowercase ASCII and tokenize into runs of bytes that ``word_byte_table`` maps to 1."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *encoded, b" " * 8]).lower()
        is_word_byte = np.frombuffer(data.translate(word_byte_table), np.bool_)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = np.ascontiguousarray(transitions[::2])
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        return cls(data, starts, transitions[1::2] - starts, bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            return mix64(chunks + n_remaining.view(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra)
        offsets = 8 * (
            np.arange(len(word_idx))
            - np.repeat(np.cumsum(n_extra) - n_extra, n_extra)
            + 1
        )
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            ),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with ``shingle_words`` words per shingle.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = Words.of(texts)
    # Zero-pad after each text so that a short text still fills one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_words), 0)
    shingles = np.zeros(max(len(padded) - shingle_words, 0), np.uint64)
    for offset in range(shingle_words):
        shingles *= _GOLDEN_GAMMA
        shingles += padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(n_words))
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
