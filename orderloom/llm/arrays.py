"""Executor-side NumPy and Arrow helpers for batches of texts or lists stored in flat buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 2 << 20

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class Texts:
    """Texts in a flat byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column. Nulls become empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(content, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of a text column, each covering about ``CHUNK_BYTES``."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(starts // CHUNK_BYTES)).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)])]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch["text"]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes assigned in order of first occurrence, and a first-occurrence mask."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, run_start_mask(np.maximum.accumulate(codes))


def merge_intervals(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent half-open intervals per group (bounds < 2**32)."""
    group_offset = group.astype(np.int64) << 32
    starts = np.sort(group_offset + start)
    ends = np.sort(group_offset + end)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(columns: Columns) -> pa.StructArray:
    """Build an Arrow struct array with one field per column."""
    return pa.StructArray.from_arrays(
        [*map(pa.array, columns.values())], names=list(columns)
    )


def list_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()
