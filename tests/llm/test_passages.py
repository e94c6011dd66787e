"""Test compact windows and passage deduplication against brute-force references."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays
from orderloom.llm.passages import (
    PassageRule,
    _compute_signatures,
    compact_windows,
    remove_repeated_passages,
)
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    SCHEMA,
    replace_random_words,
    assign_random_ids,
    make_edge_case_documents,
    make_random_text,
)


def find_repeated_words(rows, rule, percent):
    """Return (doc_id, word index) pairs in passages at least `percent`% similar to an earlier document's."""
    inverted_index = defaultdict(set)
    repeated_words = set()
    for doc_id, text in sorted(rows):
        words = (text or "").lower().split()
        shingles = [
            tuple(words[i : i + rule.width]) for i in range(len(words) - rule.width + 1)
        ]
        starts = range(len(words) - rule.words + 1)
        passages = [frozenset(shingles[i : i + rule.tokens]) for i in starts]
        for start, passage in enumerate(passages):
            candidates = set().union(*[inverted_index[shingle] for shingle in passage])
            if any(
                100 * len(passage & other) >= percent * len(passage | other)
                for other in candidates
            ):
                repeated_words |= {
                    (doc_id, start + offset) for offset in range(rule.words)
                }
        for passage in passages:
            for shingle in passage:
                inverted_index[shingle].add(passage)
    return repeated_words


def find_removed_words(rows, result):
    texts, removed_words = dict(rows), set()
    for doc_id, n_bytes, n_removed, spans, deduped_text in result:
        text_bytes = (texts[doc_id] or "").encode()
        removed_offsets = {i for start, end in spans for i in range(start, end)}
        assert (n_bytes, n_removed) == (len(text_bytes), len(removed_offsets))
        assert deduped_text.encode() == bytes(
            byte for i, byte in enumerate(text_bytes) if i not in removed_offsets
        )
        matches = enumerate(re.finditer(rb"\S+", text_bytes))
        removed_words |= {
            (doc_id, word_index)
            for word_index, match in matches
            if match.start() in removed_offsets
        }
    return removed_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), max_size=4), st.integers(1, 6)
)
def test_compact_windows_partition_spans_by_leftmost_minimum(sequences, min_width):
    values = [value for sequence in sequences for value in sequence]
    offsets = np.cumsum([0, *map(len, sequences)])
    windows = zip(
        *compact_windows(np.array(values, np.uint32), offsets, min_width), strict=True
    )
    covered_spans = [
        (start, end, min_index)
        for left, min_index, right in windows
        for start in range(left, min_index + 1)
        for end in range(max(min_index + 1, start + min_width), right + 1)
    ]
    assert sorted(covered_spans) == [
        (start, end, values.index(min(values[start:end]), start))
        for seq_start, seq_end in zip(offsets, offsets[1:], strict=False)
        for start in range(seq_start, seq_end)
        for end in range(start + min_width, seq_end + 1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_removes_all_exact_and_most_near_duplicates_without_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 3000)
    rng, rule = Random(1), PassageRule()
    passages = [make_random_text(rng, size) for size in (30, 44, 50, 51, 60, 90, 200)]
    lines = [make_random_text(rng, rng.randrange(6, 20)) for _ in range(4)]

    def make_text_with_quote(passage):
        quote = replace_random_words(
            rng, passage, rng.randrange(1 + len(passage) // 300)
        )
        prefix, suffix = (
            make_random_text(rng, rng.randrange(limit)) for limit in (30, 9)
        )
        return f"{prefix} {quote}\n{suffix}"

    duplicate = make_random_text(rng, 70)
    texts = [
        *[make_text_with_quote(passage) for passage in passages for _ in range(5)],
        *["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(30)],
        *(
            duplicate,
            duplicate,
            duplicate.upper(),
            "é " * 80,
            "é " * 300,
            " ".join([make_random_text(rng, 60)] * 2),
        ),
        *(None, None, "", "too short", "too short"),
    ]
    rows = assign_random_ids(rng, texts)
    result = collect_sorted_tuples(
        remove_repeated_passages(make_edge_case_documents(spark, rows), rule)
    )
    assert [row[0] for row in result] == sorted(dict(rows))
    removed = find_removed_words(rows, result)
    expected = find_repeated_words(rows, rule, rule.percent)
    assert find_repeated_words(rows, rule, 100) <= removed <= expected
    assert len(removed) >= 0.95 * len(expected)


def test_removes_many_copies_of_passage_from_end_of_long_document(spark):
    rng = Random(2)
    passage = make_random_text(rng, 55)
    rows = [(0, f"{make_random_text(rng, 200_000)} {passage}")]
    rows += [
        (n, "".join(f"own{n}-{k} " for k in range(20)) + passage)
        for n in range(1, 2000)
    ]
    deduped_df = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    deduped_texts = dict(collect_sorted_tuples(deduped_df, "doc_id", "text"))
    assert deduped_texts.pop(0) == rows[0][1]
    assert all(15 <= len(text.split()) <= 20 for text in deduped_texts.values())


def test_every_window_of_periodic_text_contains_a_passage():
    texts = arrays.Texts.of(pa.array(["one two three " * 40]))
    _, windows = _compute_signatures(PassageRule(), np.array([1]), texts)
    assert windows["starts"].min() > 0


def make_revision_chains(rng, n_chains, n_revisions):
    texts = []
    for _ in range(n_chains):
        words = make_random_text(rng, 55).split()
        texts.append(" ".join(words))
        for position in (19, 35, 27, 11)[:n_revisions]:
            words[position] = make_random_text(rng, 1)
            texts.append(" ".join(words))
    return texts


def test_removes_passage_matching_only_its_previous_revision(spark):
    rows = list(enumerate(make_revision_chains(Random(3), 40, 4)))
    rule = PassageRule()
    result = collect_sorted_tuples(
        remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), rule)
    )
    removed = find_removed_words(rows, result)
    expected = find_repeated_words(rows, rule, rule.percent)
    assert removed <= expected
    assert len(removed) >= 0.98 * len(expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("tiled", [False, True])
def test_removes_every_candidate_with_an_earlier_match(spark, monkeypatch, tiled):
    if tiled:
        monkeypatch.setattr("orderloom.llm.partners.TILE_ROWS", 8)
    # With votes=1, every passage that has a match becomes a candidate.
    rng, rule = Random(4), PassageRule(votes=1)
    lines = [make_random_text(rng, rng.randrange(8, 25)) for _ in range(6)]
    texts = ["\n".join(rng.choices(lines, k=5)) for _ in range(80)]
    texts = [replace_random_words(rng, text, rng.randrange(2)) for text in texts]
    rows = assign_random_ids(
        rng, [*texts, *make_revision_chains(rng, 10, 4), "é " * 80, "é " * 300]
    )
    result = collect_sorted_tuples(
        remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), rule)
    )
    removed = find_removed_words(rows, result)
    expected = find_repeated_words(rows, rule, rule.percent)
    assert len(removed) == len(expected) and removed == expected


def test_handles_empty_input(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).isEmpty()
