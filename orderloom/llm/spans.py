"""Utilities for removing spans from texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    Texts,
    iter_chunks,
    list_lengths,
    merge_intervals,
    lengths_to_offsets,
    owners,
    to_list_array,
    to_struct_array,
)

# Sentinel end offset for a span that extends to the end of the text.
TEXT_END = 2**31 - 1

# Takes a chunk and its spans as (text index, start, end) arrays, and converts them to byte offsets.
SpanLocator = Callable[
    [Texts, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


def full_text_spans(docs: DataFrame) -> DataFrame:
    """Return one span per document that covers its entire text."""
    return docs.select("doc_id", F.lit(0).alias("start"), F.lit(TEXT_END).alias("end"))


def remove_spans(
    texts: DataFrame, spans: DataFrame, to_byte_spans: SpanLocator
) -> DataFrame:
    """Remove spans and return each text's ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` bytes.

    Input spans have ``doc_id``, ``start`` and ``end`` and may overlap. Output spans are the maximal
    removed runs, as zero-based, half-open byte ranges.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            chunk, input_spans = Texts.of(batch["text"]), pc.list_flatten(
                batch["marks"]
            )
            bounds = [input_spans.field(name).to_numpy() for name in ("start", "end")]
            byte_spans = to_byte_spans(
                chunk, owners(list_lengths(batch["marks"])), *bounds
            )
            doc_idx, start, end = merge_intervals(*byte_spans)

            boundaries = np.column_stack([start, end]) + chunk.offsets[doc_idx, None]
            run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(chunk.data))
            keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            n_bytes = np.diff(chunk.offsets)
            n_removed = np.bincount(doc_idx, end - start, len(batch)).astype(np.int64)
            merged_spans = to_struct_array({"start": start, "end": end})
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_removed": n_removed,
                    "spans": to_list_array(
                        np.searchsorted(doc_idx, np.arange(len(batch) + 1)),
                        merged_spans,
                    ),
                    "kept": Texts(
                        chunk.data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
                    ).to_arrow(),
                }
            )

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("marks")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        remove_from_batches,
        "doc_id bigint, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
