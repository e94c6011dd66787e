"""Test suffix sorting and substring deduplication against brute-force implementations."""

from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays, jobs, repeats
from orderloom.llm.corpus import read_table
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.suffix_sort import HASH_BASE, suffix_array
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    SCHEMA,
    replace_random_words,
    assign_random_ids,
    make_edge_case_documents,
    make_random_text,
)


def brute_force_repeats(rows, length):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                [(r[0], r[-1] + 1) for r in runs],
                deduplicated,
            )
        )
    return result


def make_edge_case_texts(rng):
    base_text = make_random_text(rng, 90)
    long_text = make_random_text(rng, 12_000)
    lines = [make_random_text(rng, rng.randrange(4, 18)) for _ in range(6)]
    return [
        *[replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(25)],
        *["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(50)],
        *[
            f"{make_random_text(rng, 3)}{base_text[:size]}{make_random_text(rng, 3)}"
            for size in range(96, 104)
        ],
        *["".join(rng.choices("aé", [40, 1], k=rng.randrange(400))) for _ in range(20)],
        *("a" * 99, "b" * 99, "b" * 99, "c" * 100, "c" * 100, "d" * 101, "xyz" * 3000),
        *(
            long_text,
            replace_random_words(rng, long_text, 500),
            None,
            None,
            "",
            "\0" * 150,
        ),
    ]


# With base 1, all permutations of a string have the same hash.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=70), st.integers(0, 12), st.integers(1, 40))
def test_suffixes_are_sorted_even_if_hashes_collide(base, text, depth, group_size):
    data, starts = text.encode(), np.arange(len(text))
    lengths = np.minimum(depth, len(data) - starts)
    groups = starts // group_size
    order, lcp = suffix_array(
        np.frombuffer(data, np.uint8), starts, lengths, groups, base
    )
    suffixes = [data[start : start + depth] for start in starts]
    assert order.tolist() == sorted(
        starts, key=lambda start: (groups[start], suffixes[start])
    )
    assert lcp.tolist() == [
        (
            len(commonprefix([suffixes[order[i - 1]], suffixes[order[i]]]))
            if i % group_size
            else -1
        )
        for i in starts
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 2 << 20), (100, 300), (7, 2000)]
)
def test_remove_repeats_matches_brute_force(spark, monkeypatch, length, bucket_bytes):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 3000)
    rng = Random(bucket_bytes)
    rows = assign_random_ids(rng, make_edge_case_texts(rng))
    assert collect_sorted_tuples(
        remove_repeats(make_edge_case_documents(spark, rows), length)
    ) == brute_force_repeats(rows, length)


def test_boilerplate_in_unique_contexts_does_not_skew_sort_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    rng = Random(3)
    original_search = repeats._search
    max_group_sizes = []

    def search_spy(segments_df, *args):
        max_group_sizes.append(
            segments_df.groupBy("key").count().agg({"count": "max"}).first()[0]
        )
        return original_search(segments_df, *args)

    def make_random_digits():
        return "".join(rng.choices("0123456789", k=40))

    monkeypatch.setattr(repeats, "_search", search_spy)
    boilerplates = [make_random_text(rng, 60)[:size] for size in (60, 90, 98, 100, 130)]
    texts = [
        f"{make_random_digits()}{boilerplate}{make_random_digits()}"
        for boilerplate in boilerplates
        for _ in range(400)
    ]
    rows = assign_random_ids(rng, [*texts, "=" * 90_000])
    assert collect_sorted_tuples(
        remove_repeats(spark.createDataFrame(rows, SCHEMA))
    ) == brute_force_repeats(rows, 100)
    assert (
        len(max_group_sizes) == 4
        and max_group_sizes[0] <= 80
        and max(max_group_sizes[1:]) <= 20
    )


def test_empty_input(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_job_summarizes_deduplicated_text(spark, sources):
    rows = collect_sorted_tuples(
        read_table(spark, sources["sf0.01"], "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(jobs.suffix_dedup(spark, sources["sf0.01"])) == [
        (*counts, len(spans), sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in brute_force_repeats(rows, 100)
    ]
