"""Find the keys that occur more than once in a corpus with very high key cardinality.

A posting is one occurrence of a key, such as an n-gram, in a document. Most keys occur once, so a
row per posting would make the shuffle several times larger than the corpus. Instead:

1. Each chunk of documents emits one packed row of arrays (a parcel) per key bucket. Only a key's
   first posting in the chunk is sent, with its count, so a hot key reaches its bucket once per chunk.
2. Each bucket sums the counts and returns the postings of shared keys to their chunk.
3. These are merged with the chunk's remaining postings, which regroups each document's postings.

With very many chunks, even one posting per chunk overloads a bucket. Chunks are then hashed into
groups (districts) for two-stage aggregation. Each district pre-aggregates its counts and propagates
the totals back to its chunks, so a key reaches its bucket once per district. The result is the same.

A key is identified by its bucket and 32 bits of its hash, so about one key in 8,000 collides with
another, at any corpus size. Callers must use the result only to select candidates for comparison.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    Columns,
    Texts,
    iter_chunks,
    list_lengths,
    list_values,
    factorize,
    run_start_mask,
    to_list_array,
)

POSTINGS_PER_BUCKET = 1 << 19
MIN_BUCKETS = 64
# A district (pre-aggregation group) covers tens to hundreds of thousands of chunks.
POSTINGS_PER_DISTRICT = 1 << 34

PostingExtractor = Callable[[np.ndarray, Texts], tuple[np.ndarray, Columns]]

_ROUTING_COLUMNS = ("chunk", "bucket", "route")


def process_shared_postings(
    texts: DataFrame,
    extract: PostingExtractor,
    fields: Mapping[str, str],
    estimated_postings: float,
    process_chunk: Callable[[Columns], pa.Table],
    schema: str,
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Apply ``process_chunk`` to each chunk's postings whose key occurs more than once.

    ``extract`` takes the ids and texts of a chunk. It returns the postings' 64-bit hashes and
    their columns, ``doc_id`` and ``fields``, in document order. ``estimated_postings`` is the
    approximate total number of postings. ``process_chunk`` receives those columns in arbitrary row
    order, plus ``key``, its ``count`` in the corpus, and ``first_<name>`` from the key's earliest
    posting for each name in ``earliest``. It returns rows matching ``schema``.
    """
    buckets = max(MIN_BUCKETS, int(estimated_postings // POSTINGS_PER_BUCKET))
    n_districts = int(estimated_postings // POSTINGS_PER_DISTRICT) + 1
    posting_fields = {"key": "int", "count": "bigint", "doc_id": "bigint", **fields}
    result_fields = posting_fields | {
        f"first_{name}": posting_fields[name] for name in earliest
    }

    def build_schema(columns: Mapping[str, str]) -> str:
        arrays = [f"{name} array<{data_type}>" for name, data_type in columns.items()]
        return ", ".join([*(f"{name} bigint" for name in _ROUTING_COLUMNS), *arrays])

    def count_keys(table: pa.Table) -> pa.Table:
        return _count_bucket_keys(table, earliest)

    def apply_totals(table: pa.Table, totals: pa.Table) -> pa.Table:
        return _propagate_totals(table.drop_columns("district"), totals)

    def finalize_chunk(table: pa.Table) -> pa.Table:
        return process_chunk(_propagate_to_local_postings(table, earliest))

    # Sort so that a retried task produces the same chunk boundaries.
    ordered = texts.sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(
        partial(_partition_postings, extract, list(fields), buckets),
        build_schema(posting_fields),
    )
    if n_districts == 1:
        counted = packed.groupBy("route").applyInArrow(
            count_keys, build_schema(result_fields)
        )
    else:
        salted = packed.withColumn(
            "district", F.pmod(F.xxhash64("chunk"), F.lit(n_districts))
        )
        grouped = salted.where("route >= 0").groupBy("route", "district")
        partials = grouped.applyInArrow(
            _merge_partial_counts, build_schema(posting_fields)
        )
        totals = partials.groupBy("route").applyInArrow(
            count_keys, build_schema(result_fields)
        )
        cogrouped = salted.groupBy("route", "district").cogroup(
            totals.groupBy("route", "chunk")
        )
        counted = cogrouped.applyInArrow(apply_totals, build_schema(result_fields))
    return counted.groupBy("chunk").applyInArrow(finalize_chunk, schema)


def _partition_postings(
    extract: PostingExtractor,
    fields: list[str],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's postings into rows by bucket.

    Postings after a key's first in the chunk get count 0 and a separate, negative route.
    """
    for batch in iter_chunks(batches):
        ids = batch["doc_id"].to_numpy()
        hashes, payload = extract(ids, Texts.of(batch["text"]))
        bucket = (hashes >> 32) * buckets >> 32
        key_idx, is_first = factorize(bucket << 32 | hashes & 0xFFFFFFFF)
        columns = {
            "key": hashes.astype(np.int32),
            "count": np.bincount(key_idx)[key_idx] * is_first,
        }
        columns |= {name: payload[name] for name in ("doc_id", *fields)}

        group_key = (bucket << 1 | is_first).astype(np.min_scalar_type(2 * buckets))
        order = np.argsort(group_key, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(group_key[order]))
        first_rows, offsets = order[group_starts], np.append(group_starts, len(order))
        target = bucket[first_rows].view(np.int64)
        route = np.where(
            is_first[first_rows], target, -1 - (target + ids[0] % buckets) % buckets
        )
        routing = {
            "chunk": np.full(len(first_rows), ids[0]),
            "bucket": target,
            "route": route,
        }
        arrays = {
            name: to_list_array(offsets, values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch(routing | arrays)


def _count_bucket_keys(parcels: pa.Table, earliest: Sequence[str]) -> pa.Table:
    columns = _flatten_postings(parcels)
    key_idx, _ = factorize(columns["key"])
    columns["count"] = np.bincount(key_idx, columns["count"]).astype(np.int64)[key_idx]
    keep_idx = np.flatnonzero(columns["count"] != 1)
    key_idx, columns = key_idx[keep_idx], {
        name: values[keep_idx] for name, values in columns.items()
    }
    if earliest:
        first_rows = _min_id_index_per_key(key_idx, columns["doc_id"])
        earliest_idx = first_rows[np.searchsorted(key_idx[first_rows], key_idx)]
        columns |= {f"first_{name}": columns[name][earliest_idx] for name in earliest}
    return _repack_postings(parcels, keep_idx, columns)


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    """Merge a district's packed rows for one bucket into one row, with the district as chunk id."""
    columns = _flatten_postings(parcels.drop_columns("district"))
    key_idx, _ = factorize(columns["key"])
    columns["count"] = np.bincount(key_idx, columns["count"]).astype(np.int64)[key_idx]
    first_rows = _min_id_index_per_key(key_idx, columns["doc_id"])
    routing = {name: parcels[name][:1] for name in _ROUTING_COLUMNS} | {
        "chunk": parcels["district"][:1]
    }
    offsets = np.array([0, len(first_rows)])
    arrays = {
        name: to_list_array(offsets, values[first_rows])
        for name, values in columns.items()
    }
    return pa.table(routing | arrays)


def _propagate_totals(parcels: pa.Table, totals: pa.Table) -> pa.Table:
    """Join the corpus-wide totals of shared keys back onto a district's packed rows."""
    columns = _flatten_postings(parcels)
    shared = _flatten_postings(totals)
    total_idx = (
        pc.index_in(columns["key"], pa.array(shared["key"])).fill_null(-1).to_numpy()
    )
    keep_idx = np.flatnonzero((total_idx >= 0) | (columns["count"] == 0))
    for name, values in shared.items():
        if name == "count" or name not in columns:
            columns[name] = np.append(values, np.zeros(1, values.dtype))[total_idx]
    return _repack_postings(
        parcels, keep_idx, {name: values[keep_idx] for name, values in columns.items()}
    )


def _min_id_index_per_key(number: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.lexsort((ids, number))
    return order[run_start_mask(number[order])]


def _repack_postings(parcels: pa.Table, kept: np.ndarray, columns: Columns) -> pa.Table:
    """Pack the columns of the postings at indices ``kept`` back into their original rows."""
    offsets = np.searchsorted(
        kept, np.append(0, np.cumsum(list_lengths(parcels["key"])))
    )
    arrays = {name: to_list_array(offsets, values) for name, values in columns.items()}
    packed = pa.table({name: parcels[name] for name in _ROUTING_COLUMNS} | arrays)
    return packed.filter(np.diff(offsets) > 0)


def _propagate_to_local_postings(parcels: pa.Table, earliest: Sequence[str]) -> Columns:
    """Copy each key's aggregates from its first posting in the chunk to its other postings."""
    columns = _flatten_postings(parcels)
    bucket = np.repeat(parcels["bucket"].to_numpy(), list_lengths(parcels["key"]))
    columns["key"] = bucket << 32 | columns["key"].view(np.uint32)
    key_idx, _ = factorize(columns["key"])
    counted_rows = np.flatnonzero(columns["count"])
    row_by_key = np.empty(len(counted_rows), np.int64)
    row_by_key[key_idx[counted_rows]] = counted_rows
    for name in ("count", *(f"first_{name}" for name in earliest)):
        columns[name] = columns[name][row_by_key[key_idx]]
    return columns


def _flatten_postings(parcels: pa.Table) -> Columns:
    return {
        name: list_values(parcels[name])
        for name in parcels.column_names[len(_ROUTING_COLUMNS) :]
    }
