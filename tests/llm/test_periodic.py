"""Test periodic run detection and its grammar against a brute-force word comparison."""

import re
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import jobs, periodic
from orderloom.llm.grammar import Grammar
from orderloom.llm.periodic import RunRule, find_runs, with_periodic_runs
from tests.compare import collect_sorted_tuples
from tests.llm.texts import SCHEMA, make_random_text, with_conflicting_columns

# Sequences over a three-symbol alphabet, with nested and adjacent repetitions.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.builds(
        lambda parts, repeats: (sum(parts, []) * repeats)[:150],
        st.lists(children, max_size=3),
        st.integers(1, 7),
    ),
    max_leaves=8,
)


def brute_force_runs(words, rule=RunRule()):
    """Return (start, length, period) for each run, sorted by start and period."""
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            a == b for a, b in zip(words, words[period:], strict=False)
        ):
            group_size = len(list(group))
            if is_match and group_size + period >= max(
                rule.min_words, rule.min_repeats * period
            ):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def analyze_text(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return runs, " ".join(word for n, word in enumerate(words) if n not in dropped)


def build_expected_summary(doc_id, text):
    runs, collapsed = analyze_text(text)
    ranked_runs = [
        (*run, 1000 * run[1] // run[2]) for run in sorted(runs, key=lambda run: -run[1])
    ]
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = [sha256(value.encode()).hexdigest() for value in (runs_csv, collapsed)]
    return (doc_id, len(runs), *(ranked_runs[0] if runs else [None] * 4), *digests)


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_longest_common_extensions_match_brute_force(symbols):
    sequence = [3, *symbols[:70], 4]
    grammar, (a, b) = Grammar(np.array(sequence)), np.triu_indices(len(sequence), 1)
    pairs = list(zip(a, b, strict=True))
    prefix_lengths = [len(commonprefix([sequence[i:], sequence[j:]])) for i, j in pairs]
    suffix_lengths = [
        len(commonprefix([sequence[i::-1], sequence[j::-1]])) for i, j in pairs
    ]
    assert grammar.common_prefixes(a, b).tolist() == prefix_lengths
    assert grammar.common_suffixes(a, b).tolist() == suffix_lengths


def test_grammar_size_and_depth_are_bounded_for_repetitive_input():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 100_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    grammar = Grammar(np.array([2, *fibonacci, 3]))
    assert grammar.size < 300 and grammar.levels < 80


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_SEQUENCES, max_size=4),
    st.builds(RunRule, st.integers(0, 9), st.integers(2, 5)),
)
def test_finds_all_runs_within_document_boundaries(texts, rule):
    words = np.array(sum(texts, []), int)
    counts = np.array([len(text) for text in texts], int)
    expected = [
        (n, *run)
        for n, text in enumerate(texts)
        for run in brute_force_runs(text, rule)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic, "GRID_POINTS", 64)
        assert list(zip(*find_runs(words, counts, rule), strict=True)) == expected


def test_edge_case_rows_are_processed_independently(spark):
    texts = [
        None,
        "",
        " \n",
        "a " * 5,
        "a\ta\na\va\fa\ra",
        "a A " * 3,
        "é\xa0b c " * 4 + "é\xa0b",
    ]
    texts += [
        "x " + "a a a a a a b " * 4 + "y",
        "a b " * 4 + "b c " * 4,
        make_random_text(Random(1), 900, 2),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[7])]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS runs"
    )
    result_df = with_periodic_runs(docs)
    assert result_df.columns == [*docs.columns, "collapsed"]
    actual = [
        (row.doc_id, [*map(tuple, row.runs)], row.collapsed)
        for row in result_df.collect()
    ]
    assert actual == [(doc_id, *analyze_text(text)) for doc_id, text in rows]
    assert actual[7][2] == "x a b y"
    assert with_periodic_runs(docs.limit(0)).isEmpty()


def test_collapses_runs_in_very_long_texts(spark):
    passage = make_random_text(Random(2), 50_000)
    rows = [(1, "la " * 500_000), (2, f"intro {f'{passage} ' * 5}")]
    assert collect_sorted_tuples(
        with_periodic_runs(spark.createDataFrame(rows, SCHEMA)).drop("text")
    ) == [
        (1, [(0, 500_000, 1)], "la"),
        (2, [(1, 250_000, 50_000)], f"intro {passage}"),
    ]


def test_job_reports_first_longest_run(spark, tmp_path):
    rows = [
        (1, None),
        (2, "a " * 8 + "b c " * 4),
        (3, "a " * 6 + "b c d " * 4 + "b"),
        (4, "a b"),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_tuples(jobs.periodic_runs(spark, str(tmp_path)))
    assert actual == [build_expected_summary(*row) for row in rows]
    assert [row[1:6] for row in actual[1:3]] == [
        (2, 0, 8, 1, 8000),
        (2, 6, 13, 3, 4333),
    ]


def test_run_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunRule(min_repeats=1)
