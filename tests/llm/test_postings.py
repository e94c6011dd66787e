"""Test shared-key counts against a Counter, with one-level and two-level aggregation."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import postings
from orderloom.llm.arrays import mix64, owners
from tests.compare import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "value", "count", "first_doc_id")


@pytest.mark.parametrize("per_district", [postings.POSTINGS_PER_DISTRICT, 400])
def test_shared_keys_include_count_and_first_doc_id(spark, monkeypatch, per_district):
    monkeypatch.setattr(postings, "POSTINGS_PER_DISTRICT", per_district)
    rng = Random(1)
    # Each synthetic document is a list of 16-bit keys and contains key 0 twice.
    keys_by_doc = {
        n: [0, 0, *rng.choices(range(2000), k=n % 20)] for n in range(-50, 70)
    }

    def extract_postings(ids, texts):
        values = texts.data.copy().view(np.uint16)
        doc_ids = ids[owners(np.diff(texts.offsets) // 2)]
        return mix64(values.astype(np.uint64)), {
            "doc_id": doc_ids,
            "value": values.astype(np.int64),
        }

    rows = [
        (n, np.array(values, np.uint16).tobytes()) for n, values in keys_by_doc.items()
    ]
    rng.shuffle(rows)
    counts = Counter(value for values in keys_by_doc.values() for value in values)
    result_df = postings.process_shared_postings(
        spark.createDataFrame(rows, "doc_id bigint, text binary"),
        extract_postings,
        {"value": "bigint"},
        counts.total(),
        lambda shared: pa.table({name: shared[name] for name in RESULT_COLUMNS}),
        ", ".join(f"{name} bigint" for name in RESULT_COLUMNS),
        earliest=["doc_id"],
    )
    first_doc_ids = {
        value: n for n, values in reversed(keys_by_doc.items()) for value in values
    }
    expected = [
        (n, v, counts[v], first_doc_ids[v])
        for n in keys_by_doc
        for v in keys_by_doc[n]
        if counts[v] > 1
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected)
