"""Test line deduplication and its incremental index against a brute-force reference."""

import re
from collections import defaultdict
from random import Random

import pytest

from orderloom.cluster.locations import Location
from orderloom.llm import jobs, line_dedup
from orderloom.llm.line_dedup import LineIndex, LineRule, drop_repeated_lines
from tests.compare import assert_same_rows, records, collect_sorted_tuples
from tests.llm.texts import (
    SCHEMA,
    run_spec,
    assign_random_ids,
    make_edge_case_documents,
    make_random_text,
)


def normalize_line(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def reference_line_dedup(batches, rule):
    """Deduplicate the last batch, keeping a frequent line only in its first batch's highest-ID match."""
    doc_ids_by_line = defaultdict(dict)
    for batch in batches:
        for doc_id, text in sorted(batch, reverse=True):
            for line in (text or "").split("\n"):
                doc_ids_by_line[normalize_line(line)][doc_id] = None

    def should_keep(doc_id, key):
        is_frequent = (
            len(key) >= rule.min_chars
            and len(doc_ids_by_line[key]) >= rule.min_documents
        )
        return not is_frequent or doc_id == next(iter(doc_ids_by_line[key]))

    rows = []
    for doc_id, text in batches[-1]:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(rows)


def make_corpus(rng, size):
    line_pool = [make_random_text(rng, 8) for _ in range(size // 2)]
    # Cover both sides of the minimum length, including multibyte characters with no ASCII case.
    line_pool += [
        "\U0001f600" * 39,
        "\U0001f600" * 40,
        "é" * 40,
        "x" * 39,
        "\xa0" + "x" * 39,
        "",
        " ",
    ]
    footer = make_random_text(rng, 9)
    formatters = [str, str.upper, " \t{}\r".format, "\v{}\f ".format]

    def make_text():
        lines = rng.choices(line_pool, k=rng.randrange(8)) + [footer] * rng.randrange(3)
        return "\n".join(rng.choice(formatters)(line) for line in lines)

    return assign_random_ids(rng, [*(make_text() for _ in range(size)), None, "", "\n"])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("rule", "batches"), [(LineRule(), 5), (LineRule(0, 2), 1)], ids=str
)
def test_line_dedup_matches_reference(spark, rule, batches):
    rows = make_corpus(Random(1), 200)
    expected = reference_line_dedup([rows], rule)
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    assert (
        collect_sorted_tuples(
            drop_repeated_lines(make_edge_case_documents(spark, rows), rule, batches)
        )
        == expected
    )


def test_threshold_uses_document_frequency_and_highest_id_keeps_all_copies(spark):
    rare_line, frequent_line = "4" * 40, "5" * 40
    rows = [
        (n, f"{rare_line}\n{frequent_line}\n{rare_line}\n{frequent_line}")
        for n in range(4)
    ]
    rows.append((2**63 - 1, f"{frequent_line}\n" * 2))
    assert collect_sorted_tuples(
        drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), batches=2)
    ) == [
        *[(n, f"{rare_line}\n{rare_line}", 4, 2) for n in range(4)],
        (*rows[4], 3, 0),
    ]


def test_index_deduplicates_incrementally_and_compacts_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "FANOUT", 2)
    rows = make_corpus(Random(2), 100)
    rule = LineRule(40, 3)
    index_dir = Location(spark, str(tmp_path))
    batches = [rows[n::5] for n in range(5)]
    levels = []
    for batch_id, batch in enumerate(batches):
        index, docs_df = LineIndex(index_dir, rule), spark.createDataFrame(
            batch, SCHEMA
        )
        deduped_df = index.add(docs_df, f"crawl-{batch_id}")
        assert collect_sorted_tuples(deduped_df) == reference_line_dedup(
            batches[: batch_id + 1], rule
        )
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]

    files_before = set(tmp_path.rglob("*"))
    assert collect_sorted_tuples(index.add(docs_df, "crawl-4")) == reference_line_dedup(
        batches, rule
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_batch_joins_index_runs_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_join = dataframe_cls.join

    def spy_on_join(left, right, on, how="inner"):
        joined_df = original_join(left, right, on, how)
        if on == "hash":
            plans.append(joined_df._jdf.queryExecution().executedPlan().toString())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", spy_on_join)
    index = LineIndex(Location(spark, str(tmp_path)))
    for batch_id in range(3):
        index.add(
            spark.createDataFrame([(batch_id, "line " * 9)], SCHEMA), str(batch_id)
        )
    assert plans[-1].count("SortMergeJoin") == plans[-1].count("LeftAnti") == 2
    assert not re.search("Exchange|Sort ", plans[-1])


def test_handles_long_documents_and_empty_input(spark):
    line = "a line that comes again and again and again"
    docs_df = spark.createDataFrame(
        [(n, f"{line}\nshort\n" * 50_000) for n in range(5)], SCHEMA
    )
    deduped_df = drop_repeated_lines(docs_df, batches=2).selectExpr(
        "*", "length(text) AS size"
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "n_dropped", "size") == [
        *[(n, 50_000, 300_000) for n in range(4)],
        (4, 0, 2_500_000),
    ]
    assert drop_repeated_lines(docs_df.limit(0)).isEmpty()


def test_job_output_matches_spec(spark, sources):
    expected = run_spec(sources["sf0.01"], "line_dedup", "documents")
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(records(jobs.line_dedup(spark, sources["sf0.01"])), expected)
