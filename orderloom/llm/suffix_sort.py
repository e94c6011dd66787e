"""Suffix array construction for one bucket, using mergesort with polynomial hash comparisons.

Precomputed prefix hashes allow any two substrings to be compared in constant time, so a binary
search finds the longest common prefix (LCP) of two suffixes. Hashes can collide, so the final
order is verified against the raw bytes.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import run_start_mask

# An odd base for hashes modulo 2**64.
HASH_BASE = 0xD1342543DE82EF95

# Longest common extension query: maps two position arrays and limits to each pair's LCP length.
Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count``, modulo 2**64."""
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the bytes before each position, modulo 2**64."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, weights[: len(data)], out=sums[1:])
    return np.cumsum(sums, out=sums)


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:start + length]`` within each run of equal ``groups``.

    Returns the sort order and the LCP array: the number of leading bytes each suffix shares with
    its predecessor, or -1 for the first of a group. Falls back to bytewise comparison if a hash
    collision produced an incorrect order.
    """
    is_group_start = run_start_mask(groups)
    non_first_idx = np.flatnonzero(~is_group_start)
    exact_lcp_fn = _bytewise_extension(data, lengths.max(initial=0))

    def compare(
        lcp_fn: Extension, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether suffix ``a`` sorts before suffix ``b``, and their LCP length."""
        limit = np.minimum(lengths[a], lengths[b])
        lcp = lcp_fn(starts[a], starts[b], limit)
        is_less = lengths[a] < lengths[b]
        mismatched = np.flatnonzero(lcp < limit)
        pos = lcp[mismatched]
        is_less[mismatched] = (
            data[starts[a[mismatched]] + pos] < data[starts[b[mismatched]] + pos]
        )
        return is_less, lcp

    for lcp_fn in (_hashed_extension(data, base), exact_lcp_fn):
        order = _mergesort(
            is_group_start, lambda a, b, lcp_fn=lcp_fn: compare(lcp_fn, a, b)[0]
        )
        out_of_order, lcp = compare(
            exact_lcp_fn, order[non_first_idx], order[non_first_idx - 1]
        )
        if not out_of_order.any():
            break
    lcp_array = np.full(len(starts), -1, np.int32)
    lcp_array[non_first_idx] = lcp
    return order, lcp_array


def _hashed_extension(data: np.ndarray, base: int) -> Extension:
    weights = powers(base, len(data) + 1)
    sums = prefix_hashes(data, weights)

    def compute_lcp(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        low, high = np.minimum(a, b), np.maximum(a, b)
        shift = np.where(high > low, weights[high - low - 1], 1)
        prefix_diff = sums[high] - sums[low] * shift
        lcp = limit.astype(np.int64)
        rows = np.flatnonzero(
            sums[high + limit] - sums[low + limit] * shift != prefix_diff
        )
        low = low[rows]
        high = high[rows]
        shift = shift[rows]
        prefix_diff = prefix_diff[rows]
        match_len = np.zeros(len(rows), np.int64)
        mismatch_len = lcp[rows]
        for _ in range(int(mismatch_len.max(initial=0)).bit_length()):
            mid = (match_len + mismatch_len) >> 1
            equal = sums[high + mid] - sums[low + mid] * shift == prefix_diff
            match_len = np.where(equal, mid, match_len)
            mismatch_len = np.where(equal, mismatch_len, mid)
        lcp[rows] = match_len
        return lcp

    return compute_lcp


def _bytewise_extension(data: np.ndarray, max_length: int) -> Extension:
    width = int(max_length) + 1
    windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)

    def compute_lcp(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        is_mismatch = windows[a] != windows[b]
        is_mismatch[:, -1] = True
        return np.minimum(is_mismatch.argmax(axis=1), limit)

    return compute_lcp


def _mergesort(
    is_group_start: np.ndarray, is_less: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sort all groups at once with a stable bottom-up mergesort.

    Each item of a right run is positioned by a binary search in the left run, whose items then
    fill the remaining positions.
    """
    order = np.arange(len(is_group_start))
    pos_in_group = order - np.maximum.accumulate(order * is_group_start)
    for level in range(int(pos_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = pos_in_group & width > 0
        right_idx = np.flatnonzero(is_right)
        items = order[right_idx]
        pos_in_run = pos_in_group[right_idx] & (width - 1)
        low = right_idx - pos_in_run - width
        high = right_idx - pos_in_run
        # Probe the left run's last item first, so runs already in order finish in one step.
        active = np.arange(len(right_idx))
        probe = high - 1
        while len(active):
            sorts_before = is_less(items[active], order[probe])
            high[active[sorts_before]] = probe[sorts_before]
            low[active[~sorts_before]] = probe[~sorts_before] + 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active]) >> 1
        merged = np.full(len(order), -1)
        # Insertion points only decrease on a hash collision; the running max avoids losing items.
        merged[np.maximum.accumulate(low) + pos_in_run] = items
        merged[merged < 0] = order[~is_right]
        order = merged
    return order
