"""Exact similarity search for passages (windows of ``length`` tokens) against earlier documents.

1. Compute each token's frequency and whether it appears in an earlier document.
2. Apply a prefix filter: any match must contain one of the passage's rarest tokens, its probes.
   Passages with too many unseen tokens have no probes. The rest get an upper bound on the token
   set size of a match.
3. Compare each query passage with its targets, the context windows around earlier occurrences of
   each probe, until one matches. Targets are deduplicated, and those of frequent probes are split
   into tiles to mitigate skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace
from orderloom.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    Texts,
    iter_chunks,
    list_lengths,
    list_values,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    run_start_mask,
    to_list_array,
)
from orderloom.llm.postings import process_shared_postings
from orderloom.operators.joins import IdFilter, splittable_join

# Approximate number of query or target rows per tile for a single probe.
TILE_ROWS = 2048
# Small tiles are processed together in buckets of roughly this many rows.
BUCKET_ROWS = 4096
# Maximum number of passages or query-target pairs processed as one matrix.
BLOCK_ROWS = 256

_TOKEN_DTYPE = np.dtype([("value", "i8"), ("place", "i4"), ("is_open", "?")])


def find_similar_passages(
    tokens: DataFrame,
    search_ranges: DataFrame,
    query_ranges: DataFrame,
    resolved_ranges: DataFrame,
    length: int,
    percent: int,
    scratch: Workspace,
) -> DataFrame:
    """Return the query passages that match a passage in ``search_ranges`` with a smaller id.

    A match has a Jaccard similarity of at least ``percent`` percent. Input and output passages are
    represented by ``doc_id`` and a range of start positions, ``start`` to ``stop``.
    ``search_ranges`` must include ``query_ranges``. Queries in ``resolved_ranges`` are skipped.
    """
    tagged_ranges = [
        df.select(
            "doc_id", F.struct("start", "stop", F.lit(kind).alias("kind")).alias("mark")
        )
        for kind, df in enumerate((search_ranges, query_ranges, resolved_ranges))
    ]
    ranges_by_doc = (
        reduce(DataFrame.union, tagged_ranges)
        .groupBy("doc_id")
        .agg(F.collect_list("mark"))
    )
    with_ranges = tokens.join(ranges_by_doc.toDF("doc_id", "marks"), "doc_id")
    packed = scratch.stage(
        with_ranges.mapInArrow(
            partial(_pack_tokens, length), "doc_id bigint, text binary"
        )
    )

    estimated_postings = (
        search_ranges.agg(F.sum(F.col("stop") - F.col("start") + length)).first()[0]
        or 0
    )
    schema = "doc_id bigint, indexes array<int>, counts array<bigint>"
    seen_tokens = process_shared_postings(
        packed,
        partial(_build_postings, length),
        {"index": "int"},
        estimated_postings,
        _previously_seen_tokens,
        schema,
        ["doc_id"],
    )
    schema = "doc_id bigint, probe bigint, tokens array<bigint>, start int, limits array<int>"
    with_counts = packed.join(scratch.stage(seen_tokens), "doc_id")
    queries = scratch.stage(
        with_counts.mapInArrow(partial(_build_queries, length, percent), schema)
    )
    targets = scratch.stage(_build_targets(tokens, queries, length, scratch))

    def match_bucket(rows: pa.Table) -> pa.Table:
        return _match_cells(length, percent, rows)

    buckets = _assign_tiles(queries, targets, scratch).groupBy("bucket")
    return scratch.stage(
        buckets.applyInArrow(match_bucket, "doc_id bigint, start int, stop int")
    )


def _pack_tokens(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize the tokens of each document's searched passages as ``_TOKEN_DTYPE`` records."""
    for batch in batches:
        chunk_ids = lengths_to_offsets(list_lengths(batch["tokens"]))[:-1] // (
            CHUNK_BYTES // 8
        )
        for chunk in (
            batch.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
        ):
            lengths, tagged_ranges = list_lengths(chunk["tokens"]), pc.list_flatten(
                chunk["marks"]
            )
            offsets = lengths_to_offsets(lengths)
            base = offsets[owners(list_lengths(chunk["marks"]))]
            start, stop, kind = (field.to_numpy() for field in tagged_ranges.flatten())
            is_searched, is_query, is_resolved = (
                _coverage_mask(
                    (base + start)[kind == n],
                    (base + stop + extension)[kind == n],
                    offsets[-1],
                )
                for n, extension in enumerate((length - 1, 0, 0))
            )
            searched_idx = np.flatnonzero(is_searched)
            records = np.empty(len(searched_idx), _TOKEN_DTYPE)
            records["value"] = list_values(chunk["tokens"])[searched_idx]
            records["place"] = ranges(0, lengths)[searched_idx]
            records["is_open"] = (is_query & ~is_resolved)[searched_idx]
            texts = Texts(
                records.view(np.uint8),
                np.searchsorted(searched_idx, offsets) * _TOKEN_DTYPE.itemsize,
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts.to_arrow()})


def _coverage_mask(start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(start, minlength=size + 1) - np.bincount(
        stop, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _build_postings(
    length: int, ids: np.ndarray, texts: Texts
) -> tuple[np.ndarray, Columns]:
    """Build one posting per token record, keyed by token hash.

    ``index`` is the record's index within its document, or -1 outside unresolved query passages.
    """
    records = texts.data.view(_TOKEN_DTYPE)
    lengths = np.diff(texts.offsets) // _TOKEN_DTYPE.itemsize
    starts = np.flatnonzero(records["is_open"])
    index = np.where(
        _coverage_mask(starts, starts + length, len(records)), ranges(0, lengths), -1
    )
    columns = {"doc_id": np.repeat(ids, lengths), "index": index.astype(np.int32)}
    return mix64(records["value"].astype(np.uint64)), columns


def _previously_seen_tokens(shared: Columns) -> pa.Table:
    """Return, per document, the tokens of unresolved passages that occur in an earlier document."""
    rows = np.flatnonzero(
        (shared["index"] >= 0) & (shared["first_doc_id"] < shared["doc_id"])
    )
    rows = rows[np.argsort(shared["doc_id"][rows])]
    doc_starts = np.flatnonzero(run_start_mask(shared["doc_id"][rows]))
    offsets = np.append(doc_starts, len(rows))
    indexes, counts = (
        to_list_array(offsets, shared[name][rows]) for name in ("index", "count")
    )
    return pa.table(
        {
            "doc_id": shared["doc_id"][rows[doc_starts]],
            "indexes": indexes,
            "counts": counts,
        }
    )


def _build_queries(
    length: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one query row per probe occurrence, with the tokens beginning at ``start``.

    ``limits`` holds each passage's maximum target set size, or 0 if it does not use the probe.
    """
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        records = texts.data.view(_TOKEN_DTYPE)
        offsets = texts.offsets // _TOKEN_DTYPE.itemsize
        seen_idx = offsets[owners(list_lengths(chunk["indexes"]))] + list_values(
            chunk["indexes"]
        )
        # Bin frequencies on a log scale so that adjacent passages select the same probes.
        token_ranks = np.unique_inverse(records["value"]).inverse_indices
        token_ranks[seen_idx] += (
            np.log2(2 * list_values(chunk["counts"])).astype(np.int64) << 32
        )
        starts = np.flatnonzero(records["is_open"])
        probes = np.hstack(
            [
                _select_probes(length, percent, token_ranks, block)
                for block in _split_into_blocks(starts)
            ]
        )
        probe_idx, start, limit = probes[:, np.argsort(probes[0], kind="stable")]

        is_group_start = run_start_mask(probe_idx)
        row = np.cumsum(is_group_start) - 1
        first_start = start[is_group_start]
        counts = start[np.roll(is_group_start, -1)] - first_start + 1
        limits = np.zeros(counts.sum(), np.int32)
        limits[lengths_to_offsets(counts)[row] + start - first_start[row]] = limit
        widths = counts + (length - 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(
                    np.searchsorted(offsets, first_start, "right") - 1
                ),
                "probe": records["value"][probe_idx[is_group_start]],
                "tokens": to_list_array(
                    lengths_to_offsets(widths),
                    records["value"][ranges(first_start, widths)],
                ),
                "start": records["place"][first_start],
                "limits": to_list_array(lengths_to_offsets(counts), limits),
            }
        )


def _select_probes(
    length: int, percent: int, token_ranks: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Apply the prefix filter and return probe positions, passage starts and set size limits.

    A probe is a token that could be the rarest one shared with a match. The overlap is then at
    most ``suffix_size``, the number of distinct tokens from the probe onward in rank order.
    """
    positions = starts[:, None] + np.arange(length)
    positions = np.take_along_axis(positions, np.argsort(token_ranks[positions]), 1)
    sorted_ranks = token_ranks[positions]
    is_distinct = np.diff(sorted_ranks, prepend=-1) != 0
    set_size = is_distinct.sum(1, keepdims=True)
    suffix_size = set_size - np.cumsum(is_distinct, 1) + 1
    row, column = np.nonzero(
        is_distinct
        & (sorted_ranks >> 32 > 0)
        & (100 * suffix_size >= percent * set_size)
    )
    limit = (100 + percent) * suffix_size[row, column] // max(percent, 1) - set_size[
        row, 0
    ]
    return np.stack([positions[row, column], starts[row], limit])


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // BLOCK_ROWS + 1)


def _build_targets(
    tokens: DataFrame, queries: DataFrame, length: int, scratch: Workspace
) -> DataFrame:
    """Return each probe's distinct context windows, pruning those whose sets are all too large."""
    probe_bounds = queries.groupBy("probe").agg(
        F.max("doc_id").alias("last_id"), F.max(F.array_max("limits")).alias("largest")
    )
    probe_bounds = scratch.stage(probe_bounds)
    exploded = tokens.select("doc_id", F.posexplode("tokens").alias("place", "probe"))
    may_be_probe = IdFilter.of(probe_bounds, "probe").blurred().may_hold("probe")
    occurrences = splittable_join(exploded.where(may_be_probe), probe_bounds, ["probe"])
    context_start = F.greatest(F.col("place") - (length - 1), F.lit(0))
    context = F.slice(
        "tokens", context_start + 1, F.col("place") + length - context_start
    )
    targets = (
        occurrences.where("doc_id < last_id")
        .join(tokens, "doc_id")
        .withColumn("tokens", context)
    )
    min_set_size = F.greatest(
        length - F.size("tokens") + F.size(F.array_distinct("tokens")), F.lit(1)
    )
    candidates = targets.where(min_set_size <= F.col("largest"))
    return candidates.groupBy("probe", "tokens").agg(F.min("doc_id").alias("doc_id"))


def _assign_tiles(
    queries: DataFrame, targets: DataFrame, scratch: Workspace
) -> DataFrame:
    """Tile and replicate each probe's rows so every query-target tile pair shares one ``cell``."""
    join_keys = ["probe"]
    target_counts = targets.groupBy(join_keys).agg(F.count("*").alias("hosts"))
    grids = (
        queries.groupBy(join_keys)
        .agg(F.count("*").alias("visitors"))
        .join(target_counts, join_keys)
    )
    n_target_tiles, n_query_tiles = (
        F.ceil(F.col(side) / TILE_ROWS) for side in ("hosts", "visitors")
    )
    grids = scratch.stage(
        grids.withColumns({"across": n_target_tiles, "down": n_query_tiles})
    )
    n_rows = (
        grids.agg(F.sum(F.expr("hosts * down + visitors * across"))).first()[0] or 0
    )

    def assign_cells(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        tiled = splittable_join(
            df, grids.select(*join_keys, hash_axis, replica_axis), join_keys
        )
        tiled = tiled.withColumn(
            hash_axis, F.pmod(F.xxhash64("doc_id", "tokens"), F.col(hash_axis))
        )
        tiled = tiled.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )
        return tiled.withColumn("cell", F.xxhash64(*join_keys, "across", "down"))

    common_columns = ["cell", "doc_id", "tokens"]
    cells = assign_cells(queries, "down", "across").select(
        *common_columns, "start", "limits"
    )
    cells = cells.unionByName(
        assign_cells(targets, "across", "down").select(common_columns),
        allowMissingColumns=True,
    )
    return cells.withColumn("bucket", F.pmod("cell", F.lit(n_rows // BUCKET_ROWS + 1)))


@dataclass(frozen=True)
class _Stretches:
    """Token sequences padded to a fixed width, each containing up to ``length`` passages.

    A token counts toward the sets of passages in [``low``, ``high``), which contain it but not its
    previous occurrence. ``sizes`` holds each passage's set size. Passages that extend past the end
    of a row get a sentinel size too large to match.
    """

    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, length: int, pad_value: int) -> "_Stretches":
        lengths = list_lengths(column)[:, None]
        positions = np.arange(2 * length - 1)
        values = np.full((len(lengths), len(positions)), pad_value)
        values[positions < lengths] = list_values(column)
        order = np.argsort(values, kind="stable")
        is_duplicate = np.diff(np.take_along_axis(values, order, 1)) == 0
        previous_pos = np.full(values.shape, -1)
        np.put_along_axis(
            previous_pos, order[:, 1:], np.where(is_duplicate, order[:, :-1], -1), 1
        )
        high = np.minimum(positions + 1, length)
        low = np.minimum(np.maximum(previous_pos, positions - length) + 1, high)
        sizes = np.column_stack(
            [(low[:, n : n + length] <= n).sum(1) for n in range(length)]
        )
        sizes[positions[:length] + length > lengths] = 101 * length
        return cls(values, low, high, sizes.astype(np.int32))


def _match_cells(length: int, percent: int, rows: pa.Table) -> pa.Table:
    """Match queries against the targets in their cell and return the matched passage ranges.

    Each query scans targets in ``doc_id`` order, doubling the step size each round, and stops early
    once all its passages have matched.
    """
    queries = rows.filter(rows["start"].is_valid())
    targets = rows.filter(rows["start"].is_null())
    targets = targets.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
    query_spans = _Stretches.of(queries["tokens"], length, 0)
    target_spans = _Stretches.of(targets["tokens"], length, 1)
    query_ids = queries["doc_id"].to_numpy()
    target_ids = targets["doc_id"].to_numpy()
    query_cells = queries["cell"].to_numpy()
    target_cells = targets["cell"].to_numpy()
    cursor, end = (
        np.searchsorted(target_cells, query_cells, side) for side in ("left", "right")
    )
    limits = np.zeros((len(queries), length), np.int32)
    has_limit = np.arange(length) < list_lengths(queries["limits"])[:, None]
    limits[has_limit] = list_values(queries["limits"])
    was_unresolved = limits > 0
    min_target_size = target_spans.sizes.min(1)

    for active in _split_into_blocks(np.arange(len(queries))):
        step = 1
        while len(
            active := active[(cursor[active] < end[active]) & limits[active].any(1)]
        ):
            counts = np.minimum(end[active] - cursor[active], step)
            query_rows = np.repeat(active, counts)
            target_rows = ranges(cursor[active], counts)
            is_candidate = (target_ids[target_rows] < query_ids[query_rows]) & (
                min_target_size[target_rows] <= np.repeat(limits[active].max(1), counts)
            )
            for pairs in filter(len, _split_into_blocks(np.flatnonzero(is_candidate))):
                limits[
                    _match_passages(
                        percent,
                        query_spans,
                        target_spans,
                        limits,
                        query_rows[pairs],
                        target_rows[pairs],
                    )
                ] = 0
            cursor[active] += counts
            step *= 2

    row, position = np.nonzero(was_unresolved & (limits == 0))
    row, match_start, match_stop = merge_intervals(row, position, position + 1)
    query_start = queries["start"].to_numpy()[row]
    match_start, match_stop = (
        query_start + bound.astype(np.int32) for bound in (match_start, match_stop)
    )
    return pa.table(
        {"doc_id": query_ids[row], "start": match_start, "stop": match_stop}
    )


def _match_passages(
    percent: int,
    queries: _Stretches,
    targets: _Stretches,
    limits: np.ndarray,
    query_rows: np.ndarray,
    target_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and index of each query passage that matches a passage of its paired target.

    Each pair of equal tokens increments a rectangle in the passage overlap matrix. The matrix is
    built only if the target contains enough tokens of an unresolved passage for a possible match.
    """
    length = limits.shape[1]
    is_equal = (
        queries.values[query_rows, :, None] == targets.values[target_rows, None, :]
    )
    cumulative_hits = np.cumsum(np.pad(is_equal.any(2), ((0, 0), (1, 0))), 1)
    max_overlap = np.minimum(
        cumulative_hits[:, length:] - cumulative_hits[:, :length],
        queries.sizes[query_rows],
    )
    min_target_size = np.maximum(
        targets.sizes[target_rows].min(1, keepdims=True), max_overlap
    )
    may_match = (100 + percent) * max_overlap >= percent * (
        queries.sizes[query_rows] + min_target_size
    )
    is_candidate = (may_match & (limits[query_rows] > 0)).any(1)
    query_rows = query_rows[is_candidate]
    target_rows = target_rows[is_candidate]
    is_equal = is_equal[is_candidate]

    pair, query_pos, target_pos = np.unravel_index(
        np.flatnonzero(is_equal), is_equal.shape
    )
    top = queries.low[query_rows[pair], query_pos]
    bottom = queries.high[query_pos]
    left = targets.low[target_rows[pair], target_pos]
    right = targets.high[target_pos]
    deltas = np.zeros((len(query_rows), length + 1, length + 1), np.int32)
    for x, y, sign in (
        (top, left, 1),
        (top, right, -1),
        (bottom, left, -1),
        (bottom, right, 1),
    ):
        np.add.at(
            deltas.ravel(), (pair * (length + 1) + x) * (length + 1) + y, np.int32(sign)
        )
    overlap = deltas[:, :-1, :-1].cumsum(1, np.int32).cumsum(2, np.int32)
    size_sums = queries.sizes[query_rows, :, None] + targets.sizes[target_rows, None, :]
    pair, passage_idx = np.nonzero(
        ((100 + percent) * overlap >= percent * size_sums).any(2)
    )
    return query_rows[pair], passage_idx
