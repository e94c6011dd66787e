"""Remove passages that are exact or near duplicates of a passage in an earlier document.

For a given hash function, all token sequences with the same minimum token share a min-hash. These
groups, called compact windows, are the nodes of the Cartesian tree over a text's token hashes
(Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", SIGMOD 2023). Tokens are word
shingles here. The search has three steps:

1. Match each compact window that is wide enough for a passage to the first window with the same
   signature. This yields one pair per window, regardless of how frequent the signature is.
2. Combine the intervals of matched windows across hash functions. A passage becomes a candidate
   where enough intervals overlap.
3. Verify each candidate by exact comparison with the passage each of its signatures points to.

This resolves most duplicates. However, if a passage was revised twice or consists of common lines,
its signatures may first occur outside its true match. Candidates that fail verification are
therefore compared with all other earlier passages that could match them; see ``partners``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace, stage, workspace
from orderloom.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    Texts,
    iter_chunks,
    list_lengths,
    list_values,
    merge_intervals,
    mix64,
    factorize,
    lengths_to_offsets,
    owners,
    ranges,
    run_start_mask,
    to_list_array,
)
from orderloom.llm.corpus import Corpus
from orderloom.llm.partners import find_similar_passages
from orderloom.llm.postings import process_shared_postings
from orderloom.llm.spans import remove_spans, full_text_spans
from orderloom.llm.words import BYTES_PER_WORD, word_bounds, word_hashes
from orderloom.operators.joins import splittable_join


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria for passages of ``words`` words, compared as ``width``-word shingles.

    Two passages match if their Jaccard similarity is at least ``percent`` percent. A passage is a
    candidate if at least ``votes`` of its ``hashes`` min-hashes occurred earlier. The defaults give
    99% recall for passages right at the similarity threshold.
    """

    words: int = 50
    width: int = 5
    percent: int = 80
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.width <= self.words and 0 < self.votes <= self.hashes):
            raise ValueError(
                "width must be from 1 to words, and votes from 1 to hashes"
            )

    @property
    def tokens(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.width + 1


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove each passage that matches a passage in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte
    ranges ``spans`` and the remaining ``text``. First occurrences, duplicates within one document
    and texts shorter than a passage are preserved. Null text is treated as empty. Rows with a null
    id are dropped, duplicate ids are deduplicated by keeping the greatest text, and other columns
    are ignored. Very long texts are processed in full, and empty input produces no rows.
    """

    def to_byte_spans(
        texts: Texts, doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple:
        starts, ends = word_bounds(texts)
        first_word = np.searchsorted(starts, texts.offsets)
        end = np.minimum(end, np.diff(first_word)[doc_idx])
        is_long = end - start >= rule.words
        doc_idx = doc_idx[is_long]
        start = start[is_long]
        end = end[is_long]
        word_base = first_word[doc_idx]
        byte_base = texts.offsets[doc_idx]
        return (
            doc_idx,
            starts[word_base + start] - byte_base,
            ends[word_base + end - 1] - byte_base,
        )

    with workspace(docs.sparkSession) as work:
        corpus = Corpus.of(docs, work)
        end = (F.col("stop") + (rule.words - 1)).alias("end")
        matches = _find_repeated_starts(corpus, rule, work).select(
            "doc_id", "start", end
        )
        spans = stage(matches.union(full_text_spans(corpus.copies)))
    deduplicated = remove_spans(corpus.texts, spans, to_byte_spans)
    return deduplicated.withColumn("text", F.col("kept").cast("string")).drop("kept")


def compact_windows(
    values: np.ndarray, offsets: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's Cartesian tree nodes that span at least ``min_width`` values, in order.

    A node is ``left``, ``centre`` and ``right``: every subarray of ``values[left:right]`` that
    includes the centre has its first minimum there. All trees are built together, level by level.
    A span is split at all its minima at once, which keeps the tree shallow for periodic text.
    """
    nodes = [np.empty((3, 0), np.int64)]
    padded = np.append(values, values.dtype.type(0))
    left, right = offsets[:-1], offsets[1:]
    while (is_wide := right - left >= min_width).any():
        left, right = left[is_wide], right[is_wide]
        bounds = np.column_stack([left, right]).ravel()
        minima = np.minimum.reduceat(padded[: bounds[-1] + 1], bounds)[:-1]
        is_min = padded[bounds[0] : bounds[-1]] == np.repeat(minima, np.diff(bounds))
        centre = bounds[0] + np.flatnonzero(is_min)
        span = np.searchsorted(left, centre, "right") - 1
        centre, span = centre[centre < right[span]], span[centre < right[span]]
        node_left = np.where(run_start_mask(span), left[span], np.roll(centre, 1) + 1)
        nodes.append(np.stack([node_left, centre, right[span]]))
        left = np.sort(np.append(left, centre + 1))
        right = np.sort(np.append(centre, right))
    windows = np.hstack(nodes)
    return tuple(windows[:, np.argsort(windows[1])])


def _find_repeated_starts(
    corpus: Corpus, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Return the ranges of word positions, ``start`` to ``stop``, where duplicate passages begin."""
    windows_per_word = 2 * rule.hashes / (rule.tokens + 1)
    candidates = process_shared_postings(
        corpus.originals,
        partial(_compute_signatures, rule),
        {"centre": "int", "back": "smallint", "starts": "smallint"},
        windows_per_word * corpus.n_bytes / BYTES_PER_WORD,
        partial(_find_candidates, rule),
        "doc_id bigint, start int, stop int, source_id bigint, source_start int, voted boolean",
        earliest=("doc_id", "centre"),
    )
    candidates = work.stage(candidates)
    doc_ids = candidates.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    )
    texts = corpus.texts_of(work.stage(doc_ids.dropna().distinct()))
    tokens = work.stage(
        texts.mapInArrow(
            partial(_tokenize_batches, rule), "doc_id bigint, tokens array<bigint>"
        )
    )

    aligned = candidates.where(F.col("source_id").isNotNull())
    pairs = _with_own_tokens(_with_earlier_tokens(aligned, tokens, rule), tokens, rule)
    schema = "doc_id bigint, start int, stop int"
    verified = work.stage(pairs.mapInArrow(partial(_verify_candidates, rule), schema))

    shared = candidates.where("NOT voted")
    voted = candidates.where("voted")
    fallback_matches = find_similar_passages(
        tokens, shared, voted, verified, rule.tokens, rule.percent, work
    )
    return verified.union(fallback_matches)


def _compute_signatures(
    rule: PassageRule, ids: np.ndarray, texts: Texts
) -> tuple[np.ndarray, Columns]:
    """Return the signature and posting columns of each compact window.

    A window's passages begin at ``starts`` consecutive positions, from ``centre - back`` onwards.
    """
    tokens = word_hashes(texts).shingles(rule.width)
    parts = []
    for salt in mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)):
        ranks = (tokens.values * (salt | 1) >> 32).astype(np.uint32)
        left, centre, right = compact_windows(ranks, tokens.offsets, rule.tokens)
        first = np.maximum(left, centre - rule.tokens + 1)
        last = np.minimum(centre, right - rule.tokens)
        parts.append(
            (
                mix64(tokens.values[centre] + salt),
                centre,
                centre - first,
                last - first + 1,
            )
        )
    signature, centre, lookback, n_starts = (
        np.concatenate(part) for part in zip(*parts, strict=True)
    )
    order = np.argsort(centre, kind="stable")
    # A repeated minimum can leave a window too narrow for a passage, which would cancel a vote.
    order = order[n_starts[order] > 0]
    doc_idx = np.searchsorted(tokens.offsets, centre[order], "right") - 1
    return signature[order], {
        "doc_id": ids[doc_idx],
        "centre": (centre[order] - tokens.offsets[doc_idx]).astype(np.int32),
        "back": lookback[order].astype(np.int16),
        "starts": n_starts[order].astype(np.int16),
    }


def _find_candidates(rule: PassageRule, windows: Columns) -> pa.Table:
    """Return passage ranges to verify, each aligned to a position in an earlier document.

    Unaligned ranges are returned too. Those with ``voted`` set cover all candidates, and the rest
    cover all their possible matches: the passages that share enough signatures with any others.
    """
    ids, doc_idx = np.unique_inverse(windows["doc_id"])
    start = (doc_idx << 32) + windows["centre"] - windows["back"]
    stop = start + windows["starts"]
    source = windows["first_doc_id"]
    shift = windows["first_centre"] - windows["centre"]
    seen_earlier = source < windows["doc_id"]

    voted_start, voted_stop = _find_overlaps(
        start[seen_earlier], stop[seen_earlier], rule.votes
    )
    is_voted = np.searchsorted(voted_start, stop) > np.searchsorted(
        voted_stop, start, "right"
    )
    rows = np.flatnonzero(seen_earlier & is_voted)
    rows = rows[np.lexsort((shift[rows], source[rows], doc_idx[rows]))]
    is_group_start = run_start_mask(doc_idx[rows], source[rows], shift[rows])
    alignment, first, last = merge_intervals(
        np.cumsum(is_group_start) - 1,
        start[rows].astype(np.int32),
        stop[rows].astype(np.int32),
    )
    first_rows = rows[is_group_start][alignment]
    aligned = {
        "doc_id": ids[doc_idx[first_rows]],
        "start": first.astype(np.int32),
        "stop": last.astype(np.int32),
        "source_id": source[first_rows],
        "source_start": first.astype(np.int32) + shift[first_rows],
    }

    def build_unaligned_ranges(
        first: np.ndarray, last: np.ndarray, voted: bool
    ) -> pa.Table:
        bounds = {"start": first.astype(np.int32), "stop": last.astype(np.int32)}
        return pa.table(
            {"doc_id": ids[first >> 32], **bounds, "voted": np.full(len(first), voted)}
        )

    voted = build_unaligned_ranges(voted_start, voted_stop, True)
    shared = build_unaligned_ranges(*_find_overlaps(start, stop, rule.votes), False)
    return pa.concat_tables(
        [pa.table(aligned), voted, shared], promote_options="default"
    )


def _find_overlaps(
    start: np.ndarray, stop: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by at least ``min_coverage`` half-open intervals."""
    start, stop = np.sort(start), np.sort(stop)
    bounds = np.sort(np.append(start, stop))
    coverage = np.searchsorted(start, bounds, "right") - np.searchsorted(
        stop, bounds, "right"
    )
    transitions = bounds[np.diff(coverage >= min_coverage, prepend=False)]
    return transitions[::2], transitions[1::2]


def _tokenize_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        tokens = word_hashes(Texts.of(batch["text"])).shingles(rule.width)
        token_lists = to_list_array(tokens.offsets, tokens.values.view(np.int64))
        yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": token_lists})


def _with_earlier_tokens(
    aligned: DataFrame, tokens: DataFrame, rule: PassageRule
) -> DataFrame:
    """Join the source document's tokens, dropping passages whose source range is out of bounds."""
    joined = splittable_join(aligned, tokens.toDF("source_id", "tokens"), ["source_id"])
    shift = F.col("source_start") - F.col("start")
    start = F.greatest("start", -shift)
    stop = F.least("stop", F.size("tokens") - (rule.tokens - 1) - shift)
    earlier = F.slice("tokens", start + shift + 1, stop - start + (rule.tokens - 1))
    return joined.where(start < stop).select(
        "doc_id", start.alias("start"), stop.alias("stop"), earlier.alias("earlier")
    )


def _with_own_tokens(
    passages: DataFrame, tokens: DataFrame, rule: PassageRule
) -> DataFrame:
    own = F.slice(
        "tokens", F.col("start") + 1, F.col("stop") - F.col("start") + (rule.tokens - 1)
    )
    return passages.join(tokens, "doc_id").withColumn("own", own).drop("tokens")


def _verify_candidates(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages whose exact Jaccard similarity to their source meets the threshold."""
    for input_batch in batches:
        chunk_ids = lengths_to_offsets(list_lengths(input_batch["own"]))[:-1] // (
            CHUNK_BYTES // 8
        )
        for batch in (
            input_batch.filter(chunk_ids == chunk_id)
            for chunk_id in np.unique(chunk_ids)
        ):
            lengths = list_lengths(batch["own"])
            own = list_values(batch["own"])
            earlier = list_values(batch["earlier"])
            union_size = _count_distinct_in_windows(rule.tokens, own, earlier)
            size_sum = _count_distinct_in_windows(
                rule.tokens, own
            ) + _count_distinct_in_windows(rule.tokens, earlier)
            row, pos = owners(lengths), ranges(0, lengths)
            is_match = (100 * (size_sum - union_size) >= rule.percent * union_size) & (
                pos + rule.tokens <= lengths[row]
            )
            row, first, last = merge_intervals(
                row[is_match], pos[is_match], pos[is_match] + 1
            )
            start = batch["start"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": start + first.astype(np.int32),
                    "stop": start + last.astype(np.int32),
                }
            )


def _count_distinct_in_windows(width: int, *sequences: np.ndarray) -> np.ndarray:
    """Count the distinct values across the sequences in each sliding window of size ``width``.

    A value is counted in the windows that include it but not its previous occurrence.
    """
    values = np.column_stack(sequences).ravel()
    size = len(sequences[0])
    ordered = np.sort(
        factorize(values)[0].astype(np.int64) << 32 | np.arange(len(values))
    )
    pos = (ordered & 0xFFFFFFFF) // len(sequences)
    prev_pos = np.where(run_start_mask(ordered >> 32), -1, np.roll(pos, 1))
    increments = np.bincount(np.maximum(prev_pos, pos - width) + 1, minlength=size + 1)
    return np.cumsum(increments[:size]) - len(sequences) * np.arange(size)
