"""A run-length grammar built by recompression, for longest common extension (LCE) queries.

Two steps alternate until one symbol remains. Block compression replaces each maximal run of a
repeated symbol with a nonterminal. Pair compression randomly partitions the symbols into left and
right sets and replaces each adjacent left-right pair with a nonterminal, shortening the sequence by
about a quarter. Both steps depend only on a symbol's neighbours, so equal substrings are parsed
identically except for a few boundary symbols on each level. Comparisons can therefore skip whole
symbols and take a number of steps logarithmic in the substring length. Symbols are unique ids
rather than hashes, so results are exact.

Jez, "Recompression: a simple and powerful technique for word equations" (2016); I, "Longest common
extensions with recompression" (2017).
"""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import mix64, factorize, ranges, run_start_mask


@dataclass(frozen=True)
class _DirectionalView:
    """A view of the parse tree for forward or backward traversal."""

    step: int
    # Per position: the highest symbol that starts there, and the number of repetitions remaining in
    # its block from that position.
    top: np.ndarray
    copies: np.ndarray
    # Per symbol: the first child of its production rule in this direction.
    child: np.ndarray


class Grammar:
    """The grammar of a non-negative integer sequence whose first and last values are unique."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.terminals = self.size = int(sequence.max()) + 1
        capacity = self.terminals + len(sequence)
        # Per symbol: its expansion length and, for a block, the repeat count of its child.
        self.length, self.exponent = np.ones((2, capacity), np.int64)
        self.forwards, self.backwards = (
            _DirectionalView(
                step,
                sequence.copy(),
                np.ones_like(sequence),
                np.zeros(capacity, np.int64),
            )
            for step in (1, -1)
        )
        symbols = sequence.copy()
        starts = np.arange(len(sequence))
        self.levels = 0
        while len(symbols) > 1:
            self.levels += 1
            symbols, starts = self._compress_pairs(
                *self._compress_blocks(symbols, starts)
            )

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return longest common prefix lengths for pairs of distinct start positions."""
        return self._extensions(self.forwards, a, b)

    def common_suffixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return longest common suffix lengths for pairs of distinct, inclusive end positions."""
        return self._extensions(self.backwards, a, b)

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        repeat_idx = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(repeat_idx):
            return symbols, starts
        run_starts = np.flatnonzero(
            run_start_mask(repeat_idx - np.arange(len(repeat_idx)))
        )
        first_idx = repeat_idx[run_starts] - 1
        counts = np.diff(run_starts, append=len(repeat_idx)) + 1

        run_offsets = ranges(1, counts - 1)
        widths = self.length[symbols[repeat_idx]]
        self.forwards.copies[starts[repeat_idx]] = (
            np.repeat(counts, counts - 1) - run_offsets
        )
        self.backwards.copies[starts[repeat_idx - 1] + widths - 1] = run_offsets
        new_symbols = self._named(symbols[first_idx], counts)
        self.exponent[new_symbols] = counts
        self.length[new_symbols] = counts * self.length[symbols[first_idx]]
        return self._replaced(symbols, starts, new_symbols, first_idx, repeat_idx)

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_left = (
            mix64((symbols + (self.levels << 40)).view(np.uint64)).view(np.int64) < 0
        )
        first_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left = symbols[first_idx]
        right = symbols[first_idx + 1]
        new_symbols = self._named(left, right)
        self.length[new_symbols] = self.length[left] + self.length[right]
        return self._replaced(symbols, starts, new_symbols, first_idx, first_idx + 1)

    def _named(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Allocate a symbol id for each distinct pair. New ids exceed all existing ones."""
        codes, is_first = factorize(a << 32 | b)
        new_symbols = codes.astype(np.int64) + self.size
        self.size += int(is_first.sum())
        return new_symbols

    def _replaced(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        new_symbols: np.ndarray,
        first_idx: np.ndarray,
        drop_idx: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Replace the first children at ``first_idx`` with new symbols and drop their siblings."""
        self.forwards.child[new_symbols], self.backwards.child[new_symbols] = (
            symbols[first_idx],
            symbols[first_idx + 1],
        )
        self.forwards.top[starts[first_idx]] = new_symbols
        self.backwards.top[starts[first_idx] + self.length[new_symbols] - 1] = (
            new_symbols
        )
        symbols[first_idx] = new_symbols
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[drop_idx] = False
        keep_idx = np.flatnonzero(keep_mask)
        return symbols[keep_idx], starts[keep_idx]

    def _extensions(
        self, view: _DirectionalView, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Run vectorized LCE queries: skip equal symbols, otherwise expand the newer one."""
        origins = np.stack([a, b])
        match_lengths = np.zeros(len(a), np.int64)
        queries = np.arange(len(a))
        symbols = view.top[origins]
        copies = view.copies[origins]
        while len(queries):
            newer = symbols.max(axis=0)
            is_equal = symbols[0] == symbols[1]
            matched = queries[is_equal]
            match_lengths[matched] += (
                copies[:, is_equal].min(axis=0) * self.length[newer[is_equal]]
            )
            positions = origins[:, matched] + view.step * match_lengths[matched]

            expand_idx = np.flatnonzero(~is_equal & (newer >= self.terminals))
            symbols = symbols[:, expand_idx]
            copies = copies[:, expand_idx]
            newer = newer[expand_idx]
            copies = np.where(symbols == newer, self.exponent[newer], copies)
            symbols = np.where(symbols == newer, view.child[newer], symbols)

            queries = np.concatenate([matched, queries[expand_idx]])
            symbols = np.hstack([view.top[positions], symbols])
            copies = np.hstack([view.copies[positions], copies])
        return match_lengths
