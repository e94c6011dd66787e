"""Language-agnostic statistics of full texts, used as features by the quality classifier."""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import Texts, chunk_slices, owners, run_start_mask
from orderloom.llm.words import Hashes, word_hashes

# Byte classes whose fraction of each text is measured. Any other byte counts as a symbol.
BYTE_CLASSES = {
    "letters": ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "spaces": b" \t\v\f\r",
    "line_breaks": b"\n",
    "full_stops": b".?",
    "pauses": b",;:",
    "exclamations": b"!",
}
STATISTICS = (
    *BYTE_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "repeated_words",
    "commonest_word",
    "stutter",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with all zeros for a null or empty text.

    Ratios are square-root transformed to spread out the small values that most texts have.
    """
    parts = [
        np.column_stack([*_compute_statistics(Texts.of(texts[rows]))])
        for rows in chunk_slices(texts)
    ]
    return np.vstack([np.empty((0, len(STATISTICS))), *parts])


def _compute_statistics(texts: Texts) -> Iterator[np.ndarray]:
    def sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.sqrt(count / np.maximum(total, 1))

    n_bytes = np.diff(texts.offsets)
    yield from (sqrt_ratio(count, n_bytes) for count in _count_byte_classes(texts).T)

    words = word_hashes(texts)
    n_words = words.counts
    doc_idx = owners(words.counts)
    yield np.log1p(n_words)
    yield np.log1p(n_bytes / np.maximum(n_words, 1))
    n_distinct, max_frequency = _word_frequencies(words, doc_idx)
    yield sqrt_ratio(n_words - n_distinct, n_words)
    yield sqrt_ratio(np.maximum(max_frequency - 1, 0), n_words)
    consecutive_repeat_docs = doc_idx[~run_start_mask(doc_idx, words.values)]
    yield sqrt_ratio(
        np.bincount(consecutive_repeat_docs, minlength=len(n_words)), n_words
    )
    trigrams = words.shingles(3)
    yield sqrt_ratio(trigrams.counts - trigrams.distinct().counts, trigrams.counts)


def _count_byte_classes(texts: Texts) -> np.ndarray:
    n_classes = len(BYTE_CLASSES) + 1
    lookup = np.full(256, n_classes - 1, np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES.values()):
        lookup[list(members)] = class_id
    lengths = np.diff(texts.offsets)
    bin_idx = np.repeat(n_classes * np.arange(len(lengths)), lengths)
    bin_idx += np.frombuffer(texts.data.tobytes().translate(lookup.tobytes()), np.uint8)
    return np.bincount(bin_idx, minlength=n_classes * len(lengths)).reshape(
        -1, n_classes
    )


def _word_frequencies(
    words: Hashes, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct words and the count of its most frequent word."""
    values = words.values.copy()
    for start, end in pairwise(words.offsets.tolist()):
        values[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(doc_idx, values))
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_frequency, doc_idx[run_starts], np.diff(run_starts, append=len(values))
    )
    return np.bincount(doc_idx[run_starts], minlength=len(max_frequency)), max_frequency
