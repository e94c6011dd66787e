"""Exact substring deduplication across a corpus, using a sparse suffix array.

Each window of the minimum length has an anchor (minimizer): its n-gram with the smallest hash.
Equal windows have equal anchors at equal offsets, so only suffixes that start at an anchor need
sorting, and only if that n-gram is also an anchor elsewhere. Spark partitions these suffixes by
their first n-gram. Each bucket sorts both the suffixes and the reversed text preceding them. Two
windows are equal if and only if they match on both sides of the anchor, which is read from the two
longest common prefix (LCP) arrays.

For a hot anchor, one too frequent for a single task, identical surrounding segments are
deduplicated first. If too many distinct segments remain, their windows are re-anchored on longer
n-grams, which splits the hot key. A hash match alone is never treated as a duplicate.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace, stage, workspace
from orderloom.llm.arrays import (
    Columns,
    Texts,
    mix64,
    factorize,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from orderloom.llm.corpus import Corpus
from orderloom.llm.postings import process_shared_postings
from orderloom.llm.spans import remove_spans, full_text_spans
from orderloom.llm.suffix_sort import HASH_BASE, powers, prefix_hashes, suffix_array
from orderloom.operators.joins import IdFilter, id_salt, salted_join

# Maximum candidate n-grams per window, which gives about one anchor every 40 bytes.
GRAMS_PER_WINDOW = 76
# Target bytes of text per bucket. A single anchor's suffixes may take up to four times this.
BUCKET_BYTES = 2 << 20
# Factor by which the candidate n-grams per window shrink each time a hot anchor is split.
NARROWING = 5

# Anchors are extracted in blocks that fit in the CPU cache.
_STRIDE = 1 << 15
_SEGMENTS_TYPE = "array<struct<start: int, before: int, length: int, common: boolean>>"
_SPAN_SCHEMA = "doc_id bigint, start int, end int"


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove each byte covered by a substring of ``min_length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one; overlapping
    occurrences count. Substrings are matched against the original input and never cross documents.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte
    ranges ``spans`` and the ``kept`` bytes, which may end mid-character where a span begins. Null
    text is treated as empty. Rows with a null id are dropped, duplicate ids are resolved by taking
    the maximum text, and other columns are ignored. Long texts are not truncated, and empty input
    returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")

    def to_byte_spans(
        texts: Texts, doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple:
        end = np.minimum(end, np.diff(texts.offsets)[doc_idx])
        meets_min_length = end - start >= min_length
        return doc_idx[meets_min_length], start[meets_min_length], end[meets_min_length]

    with workspace(docs.sparkSession) as work:
        corpus = Corpus.of(docs, work)
        spans = stage(
            _find_repeated_spans(corpus, min_length, work).union(
                full_text_spans(corpus.copies)
            )
        )
    return remove_spans(corpus.texts, spans, to_byte_spans)


def _find_repeated_spans(corpus: Corpus, window: int, work: Workspace) -> DataFrame:
    """Return spans that cover the repeated windows of the distinct texts.

    Consecutive windows that share an anchor form a segment (the ``piece`` column), in which
    ``before`` is the byte offset of the anchor.
    """
    gram = max(window - GRAMS_PER_WINDOW + 1, (window + 3) // 4)
    segments_per_bucket = max(1, BUCKET_BYTES // window)
    segment_bounds = process_shared_postings(
        corpus.originals,
        partial(_extract_anchors, window, gram),
        {"start": "int", "before": "tinyint", "windows": "tinyint"},
        2 * corpus.n_bytes / (window - gram + 2),
        partial(_group_segments_by_document, window, 4 * segments_per_bucket),
        f"doc_id bigint, pieces {_SEGMENTS_TYPE}",
    )
    segment_bounds = work.stage(segment_bounds)
    n_segments = segment_bounds.agg(F.sum(F.size("pieces"))).first()[0] or 0

    rare_segments = _with_anchor_key(
        _extract_segments(corpus, segment_bounds).where(~F.col("common")), gram
    )
    spans = work.stage(
        _search(rare_segments, window, n_segments // segments_per_bucket + 1)
    )
    hot_anchor_docs = segment_bounds.where(F.array_contains("pieces.common", True))
    if hot_anchor_docs.isEmpty():
        return spans
    hot_segments = (
        _extract_segments(corpus, hot_anchor_docs).where("common").drop("common")
    )
    hot_spans = _search_hot_anchors(
        hot_segments, window, gram, segments_per_bucket, work
    )
    return reduce(DataFrame.union, hot_spans, spans)


def _search_hot_anchors(
    pieces: DataFrame, window: int, gram: int, segments_per_bucket: int, work: Workspace
) -> Iterator[DataFrame]:
    """Yield repeated spans for hot anchors, with at most a bucket's worth of one anchor per task.

    Equal windows share an anchor at every n-gram length, so they stay co-located. In the worst case
    the n-gram grows to the whole window, where distinct segments always have distinct anchors.
    """
    while True:
        flagged = work.stage(_with_is_repeat(work.stage(pieces)))
        end = F.col("start") + F.length("piece")
        yield flagged.where("is_repeat").select("doc_id", "start", end)
        if gram == window:
            return
        deduplicated = _with_anchor_key(flagged.where(~F.col("is_repeat")), gram)
        hot_keys = (
            deduplicated.groupBy("key")
            .count()
            .where(F.col("count") > segments_per_bucket)
        )
        hot_key_filter = IdFilter.of(work.stage(hot_keys), "key")
        buckets = deduplicated.count() // segments_per_bucket + 1
        yield work.stage(
            _search(hot_key_filter.rows_without(deduplicated, "key"), window, buckets)
        )
        if not hot_key_filter.count:
            return
        gram = window - (window - gram) // NARROWING
        pieces = _resegment(hot_key_filter.rows_of(deduplicated, "key"), window, gram)


def _extract_anchors(
    window: int, gram: int, ids: np.ndarray, texts: Texts
) -> tuple[np.ndarray, Columns]:
    """Return each segment's anchor hash, position and number of ``windows``."""
    weights = powers(HASH_BASE, _STRIDE + window)
    inverses = powers(pow(HASH_BASE, -1, 2**64), _STRIDE + window) * HASH_BASE
    positions = np.arange(_STRIDE + window - gram, dtype=np.uint32)
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    n_windows = len(texts.data) - window + 1
    for block_start in range(0, n_windows, _STRIDE):
        sums = prefix_hashes(
            texts.data[block_start : block_start + _STRIDE + window - 1], weights
        )
        hashes = (sums[gram:] - sums[:-gram]) * inverses[: len(sums) - gram]
        packed_keys = (hashes >> 48 << 16).astype(np.uint32) | positions[: len(hashes)]
        minimizers = _sliding_minimum(packed_keys, window - gram + 1)
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        anchor_pos = (minimizers[run_starts] & 0xFFFF).astype(np.int64)
        parts.append(
            (block_start + run_starts, block_start + anchor_pos, hashes[anchor_pos])
        )
    first_window, anchor, hashes = (
        np.concatenate(part) for part in zip(*parts, strict=True)
    )
    is_new = run_start_mask(anchor)
    first_window = first_window[is_new]
    anchor = anchor[is_new]
    hashes = hashes[is_new]

    doc_idx = np.searchsorted(texts.offsets, anchor, "right") - 1
    start = np.maximum(first_window, texts.offsets[doc_idx])
    stop = np.minimum(
        np.append(first_window, n_windows)[1:], texts.offsets[doc_idx + 1] - window + 1
    )
    columns = {
        "doc_id": ids[doc_idx],
        "start": (start - texts.offsets[doc_idx]).astype(np.int32),
        "before": (anchor - start).astype(np.int8),
        "windows": (stop - start).astype(np.int8),
    }
    in_bounds = stop > start
    return mix64(hashes[in_bounds]), {
        name: values[in_bounds] for name, values in columns.items()
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _group_segments_by_document(
    window: int, most_sorted: int, shared: Columns
) -> pa.Table:
    order = np.lexsort((shared["start"], shared["doc_id"]))
    doc_starts = np.flatnonzero(run_start_mask(shared["doc_id"][order]))
    fields = {
        "start": shared["start"],
        "before": shared["before"].astype(np.int32),
        "length": shared["windows"].astype(np.int32) + (window - 1),
        "common": shared["count"] > most_sorted,
    }
    segments = to_struct_array({name: values[order] for name, values in fields.items()})
    ids = shared["doc_id"][order[doc_starts]]
    return pa.table(
        {
            "doc_id": ids,
            "pieces": to_list_array(np.append(doc_starts, len(order)), segments),
        }
    )


def _extract_segments(corpus: Corpus, segment_bounds: DataFrame) -> DataFrame:
    joined = corpus.texts_of(segment_bounds).join(segment_bounds, "doc_id")
    segment = F.substring("text", F.col("start") + 1, F.col("length")).alias("piece")
    exploded = joined.select("doc_id", "text", F.inline("pieces"))
    return exploded.select("doc_id", "start", "before", "common", segment)


def _resegment(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Regroup the same windows into shorter segments, using anchors of ``gram`` bytes."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, splits = _extract_anchors(
                window, gram, np.arange(len(batch)), Texts.of(batch["piece"])
            )
            parent_rows = batch.take(splits["doc_id"])
            yield pa.record_batch(
                [
                    *parent_rows.columns,
                    splits["start"],
                    splits["before"],
                    splits["windows"],
                ],
                names=[*parent_rows.column_names, "skip", "before", "windows"],
            )

    schema = "doc_id bigint, start int, piece binary, skip int, before tinyint, windows tinyint"
    splits = pieces.select("doc_id", "start", "piece").mapInArrow(
        split_segments, schema
    )
    return splits.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("before").cast("int"),
        F.substring("piece", F.col("skip") + 1, F.col("windows") + (window - 1)).alias(
            "piece"
        ),
    )


def _with_anchor_key(pieces: DataFrame, gram: int) -> DataFrame:
    key = F.xxhash64(F.substring("piece", F.col("before") + 1, gram))
    return pieces.select("doc_id", "start", "before", "piece", key.alias("key"))


def _search(pieces: DataFrame, window: int, buckets: int) -> DataFrame:
    def search(bucket: pa.Table) -> pa.Table:
        return _search_bucket(bucket, window)

    bucketed = pieces.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return bucketed.groupBy("bucket").applyInArrow(search, _SPAN_SCHEMA)


def _search_bucket(pieces: pa.Table, window: int) -> pa.Table:
    """Return the span of each segment that is covered by repeated windows.

    Every window of a segment contains its anchor, so the span is contiguous.
    """
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "start")]
    )
    texts = Texts.of(pieces["piece"].combine_chunks())
    keys = pieces["key"].to_numpy()
    before = pieces["before"].to_numpy()
    anchors = texts.offsets[:-1] + before
    after = np.diff(texts.offsets).astype(np.int32) - before
    right_order, right_lcp = suffix_array(texts.data, anchors, after, keys)
    reversed_anchors = len(texts.data) - anchors
    left_order, left_lcp = suffix_array(
        texts.data[::-1].copy(), reversed_anchors, before, keys
    )
    right_rank = np.argsort(right_order)
    left_rank = np.argsort(left_order)

    left_extent, right_extent = np.zeros((2, len(keys)), np.int32)
    for anchor_offset in range(before.max() + 1):
        rows = np.flatnonzero(
            (before >= anchor_offset) & (after >= window - anchor_offset)
        )
        right_class = np.cumsum(right_lcp < window - anchor_offset)[right_rank[rows]]
        left_class = np.cumsum(left_lcp < anchor_offset)[left_rank[rows]]
        repeated = rows[~factorize(right_class << 32 | left_class)[1]]
        left_extent[repeated] = anchor_offset
        right_extent[repeated] = np.maximum(
            right_extent[repeated], window - anchor_offset
        )

    anchor = pieces["start"].to_numpy() + before
    spans = {
        "doc_id": pieces["doc_id"],
        "start": anchor - left_extent,
        "end": anchor + right_extent,
    }
    return pa.table(spans).filter(right_extent > 0)


def _with_is_repeat(pieces: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true if an earlier segment has identical bytes."""
    position = F.struct("doc_id", "start")
    first_occurrences = pieces.groupBy("piece").agg(F.min(position).alias("first"))
    joined = salted_join(pieces, first_occurrences, ["piece"], id_salt("doc_id"))
    return joined.withColumn("is_repeat", position != F.col("first")).drop("first")
