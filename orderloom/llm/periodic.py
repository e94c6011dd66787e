"""Detect and collapse periodic runs, where a text repeats the same word sequence back to back.

In a run of period q, every word except the last q equals the word q positions later. A run that is
long enough has at least m such words in a row, so one of them lies on a grid of every m-th position.
Because m grows with q, the total number of grid points over all periods is a harmonic sum. At each
point, a grammar of the text gives the exact longest common extension in both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.llm.arrays import (
    Texts,
    chunk_slices,
    lengths_to_offsets,
    owners,
    ranges,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from orderloom.llm.grammar import Grammar
from orderloom.llm.words import word_bounds

# Approximate number of grid points processed per batch.
GRID_POINTS = 1 << 19

_FIELDS = ("start", "length", "period")
_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def matches_needed(self, period: np.ndarray) -> np.ndarray:
        """Return how many consecutive words must equal the word one period later."""
        return np.maximum(self.min_words, self.min_repeats * period) - period


def with_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add the periodic ``runs`` found in each row's ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a ``start``, a ``length`` and its smallest ``period``. Runs may overlap or nest, and are
    sorted by start, then period. Collapsing drops every word that lies in a run after that run's
    first period, and joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. Very long texts are processed
    in full, in near-linear time. Rows are processed independently without a shuffle, so duplicate
    rows and invalid ids are preserved, and empty input produces no rows. Existing ``runs`` and
    ``collapsed`` columns are replaced.
    """

    @F.arrow_udf(f"struct<runs: array<{_RUN_SCHEMA}>, collapsed: binary>")
    def detect_runs(texts: pa.Array) -> pa.Array:
        parts = [
            _find_and_collapse_runs(Texts.of(texts[rows]), rule)
            for rows in chunk_slices(texts)
        ]
        return pa.concat_arrays(parts)

    other_columns = [quoted(name) for name in docs.drop("runs", "collapsed").columns]
    with_runs = docs.select(
        *other_columns, detect_runs(F.col("text").cast("binary")).alias("runs")
    )
    collapsed = F.col("runs.collapsed").cast("string").alias("collapsed")
    return with_runs.select(*other_columns, "runs.runs", collapsed)


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its run count, longest run, and runs and collapsed text digests.

    Ties for the longest run go to the first listed. Its four columns are null if there are no runs.
    """
    lengths = F.col("runs.length")
    longest = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    lines = F.transform(
        "runs", lambda r: F.format_string("%d,%d,%d\n", *[r[n] for n in _FIELDS])
    )
    return docs_with_runs.withColumn("longest", longest).select(
        *("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.*"),
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs(
    word_ids: np.ndarray, counts: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, length and period, sorted by text, start and period.

    ``word_ids`` holds the concatenated word ids of all texts, and ``counts`` their word counts.
    """
    # A unique sentinel before and after each text stops comparisons at text boundaries.
    text_starts = lengths_to_offsets(counts + 1) + 1
    sequence = np.empty(text_starts[-1], np.int64)
    sequence[text_starts - 1] = np.arange(len(text_starts))
    sequence[ranges(text_starts[:-1], counts)] = word_ids + len(text_starts)
    grammar = Grammar(sequence)
    parts = [np.zeros((3, 0), np.int64)]

    for point, period in _iter_grid_points(text_starts[:-1], counts, rule):
        repeats = np.flatnonzero(sequence[point] == sequence[point + period])
        point, period = point[repeats], period[repeats]
        min_matches = rule.matches_needed(period)
        suffix_len = grammar.common_suffixes(point - 1, point + period - 1)
        # Report each run only at its first grid point.
        is_first = suffix_len < min_matches
        point, period, min_matches, suffix_len = np.stack(
            [point, period, min_matches, suffix_len]
        )[:, is_first]
        matches = suffix_len + grammar.common_prefixes(point, point + period)
        parts.append(
            np.stack([point - suffix_len, matches + period, period])[
                :, matches >= min_matches
            ]
        )

    # Multiples of a run's period produce the same span; deduplicate to the smallest period.
    runs = np.hstack(parts)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_start_mask(runs[0], runs[1])]
    start, length, period = runs[:, np.lexsort((runs[2], runs[0]))]
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    return text_idx, start - text_starts[text_idx], length, period


def _iter_grid_points(
    text_starts: np.ndarray, counts: np.ndarray, rule: RunRule
) -> Iterator[tuple]:
    """Yield the positions and periods of all texts' grid points in batches."""
    max_period = counts // rule.min_repeats
    text_idx = owners(max_period)
    period = ranges(1, max_period)
    stride = rule.matches_needed(period)
    n_points = (counts[text_idx] - period) // stride
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(n_points)[:-1] // GRID_POINTS)
    )
    for grids in np.split(np.arange(len(n_points)), batch_starts[1:]):
        grid = np.repeat(grids, n_points[grids])
        yield text_starts[text_idx[grid]] + ranges(1, n_points[grids]) * stride[
            grid
        ] - 1, period[grid]


def _find_and_collapse_runs(texts: Texts, rule: RunRule) -> pa.StructArray:
    starts, ends = word_bounds(texts)
    offsets = np.searchsorted(starts, texts.offsets)
    bounds = np.append(np.column_stack([starts, ends]), len(texts.data))
    words = Texts(texts.data, bounds).to_arrow().take(np.arange(0, 2 * len(starts), 2))
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_idx, start, length, period = find_runs(word_ids, np.diff(offsets), rule)

    first_word = offsets[text_idx] + start
    size = len(words) + 1
    opened, closed = (
        np.bincount(first_word + delta, minlength=size) for delta in (period, length)
    )
    keep_mask = np.cumsum(opened - closed)[:-1] == 0
    collapsed = pc.binary_join(
        to_list_array(lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)),
        b" ",
    )
    runs = to_struct_array({"start": start, "length": length, "period": period})
    runs_by_text = to_list_array(
        np.searchsorted(text_idx, np.arange(len(offsets))), runs
    )
    return pa.StructArray.from_arrays([runs_by_text, collapsed], ["runs", "collapsed"])
