"""Tokenisation of a chunk of texts into 64-bit hashes of words and word shingles.

A word is a maximal run of bytes other than ASCII whitespace, with A to Z lowercased. The
probability of a hash collision between two texts of a thousand words each is about 1 in 10**13.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orderloom.llm.arrays import (
    Texts,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)

# Typical word length including its separator, used to estimate a corpus's word count.
BYTES_PER_WORD = 6

# Base of the polynomial hash that combines a shingle's word hashes. Any large odd number works.
_SHINGLE_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Hashes:
    """One list of hashes per text: ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> "Hashes":
        """Hash each ``width``-word shingle in order. A shorter non-empty text is one shingle."""
        counts, padding = self.counts, width - 1
        starts = self.offsets + padding * np.arange(len(self.offsets))
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[ranges(starts[:-1], counts)] = self.values
        combined = padded[: starts[-1]].copy()
        for shift in range(1, width):
            combined *= _SHINGLE_BASE
            combined += padded[shift : starts[-1] + shift]
        n_shingles = np.maximum(counts - padding, counts > 0)
        return Hashes(
            mix64(combined[ranges(starts[:-1], n_shingles)]),
            lengths_to_offsets(n_shingles),
        )

    def distinct(self) -> "Hashes":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_new = run_start_mask(values)
        is_new[self.offsets[:-1][self.counts > 0]] = True
        unique_idx = np.flatnonzero(is_new)
        return Hashes(values[unique_idx], np.searchsorted(unique_idx, self.offsets))


def word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the chunk."""
    is_word_byte = (texts.data != 0x20) & (texts.data - 0x09 > 0x0D - 0x09)
    mid_word = np.zeros(len(is_word_byte) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[texts.offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~mid_word[:-1]),
        np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1,
    )


def word_hashes(texts: Texts) -> Hashes:
    """Hash the words of each text in eight-byte blocks."""
    starts, ends = word_bounds(texts)
    lowercased = texts.data.tobytes().lower() + bytes(8)
    blocks = np.ndarray(len(texts.data) + 1, "<u8", lowercased, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, n_blocks) + (ranges(0, n_blocks) << 3)
    remaining = (np.repeat(ends, n_blocks) - block_starts).view(np.uint64)
    word_bytes = blocks[block_starts] << ((8 - np.minimum(remaining, 8)) << 3)
    sums = np.zeros(len(block_starts) + 1, np.uint64)
    np.cumsum(mix64(mix64(word_bytes) + remaining), out=sums[1:])
    return Hashes(
        np.diff(sums[lengths_to_offsets(n_blocks)]),
        np.searchsorted(starts, texts.offsets),
    )
