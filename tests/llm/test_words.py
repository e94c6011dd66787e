"""Test executor-side helpers against pure Python reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays, graph
from orderloom.llm.arrays import Texts, merge_intervals
from orderloom.llm.postings import process_shared_postings
from orderloom.llm.words import word_hashes
from tests.compare import collect_sorted_tuples
from tests.llm.texts import SCHEMA, make_random_text

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\x0b\x1f\xa0", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    column = pa.array(["left out", *texts], pa.string())[1:]
    hashes = word_hashes(Texts.of(column)).shingles(width)
    shingles = []
    for text, (start, end) in zip(texts, pairwise(hashes.offsets), strict=True):
        tokens = (text or "").encode().lower().split()
        count = max(len(tokens) - width + 1, bool(tokens))
        shingles += [tuple(tokens[i : i + width]) for i in range(count)]
        assert end - start == count
    pairs = set(zip(shingles, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(shingles)) == len(set(hashes.values.tolist()))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    group, start, length = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(group, start, start + length), strict=True))
    covered = [(g, pos) for g, begin, end in merged for pos in range(begin, end)]
    assert covered == sorted({(g, s + k) for g, s, n in intervals for k in range(n)})
    assert all(a[0] < b[0] or a[2] < b[1] for a, b in pairwise(merged))


def test_postings_include_key_count_and_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 500)
    rng = Random(1)
    rows = [
        (doc_id, "hot hot " + make_random_text(rng, 20, 2000))
        for doc_id in range(120, 0, -1)
    ]

    def extract_postings(ids, texts):
        words = word_hashes(texts)
        positions = arrays.ranges(0, words.counts)
        return words.values, {
            "doc_id": np.repeat(ids, words.counts),
            "place": positions,
        }

    columns = ("doc_id", "place", "count", "first_doc_id", "first_place")
    result_df = process_shared_postings(
        *(
            spark.createDataFrame(rows, SCHEMA),
            extract_postings,
            {"place": "bigint"},
            0,
        ),
        lambda shared: pa.table({name: shared[name] for name in columns}),
        ", ".join(f"{name} bigint" for name in columns),
        earliest=("doc_id", "place"),
    )
    postings = sorted(
        (i, pos, word) for i, text in rows for pos, word in enumerate(text.split())
    )
    counts = Counter(word for _, _, word in postings)
    first_seen = {word: (i, pos) for i, pos, word in reversed(postings)}
    expected = [
        (i, pos, counts[word], *first_seen[word])
        for i, pos, word in postings
        if counts[word] > 1
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_connected_components_merge_chain_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 20)
    chain = Random(2).sample(range(1000), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (2000, 2001)], "a bigint, b bigint"
    )
    expected = [(node, min(chain)) for node in sorted(chain)[1:]]
    assert collect_sorted_tuples(graph.link_components(edges_df)) == [
        *expected,
        (2001, 2000),
    ]
