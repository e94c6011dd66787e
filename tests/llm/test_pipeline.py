"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import re
from random import Random

import pytest

import corpus_pipeline
from orderloom.cluster import scratch
from orderloom.llm import jobs
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(spark.createDataFrame(docs, SCHEMA)),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text = make_random_text(rng, 20)
    clean = [
        (n, make_random_text(rng, 100), "big" if n % 4 else None) for n in range(200)
    ]
    spam = [(n, "BUY!! " * rng.randrange(20, 90), "big") for n in range(200, 240)]
    duplicates = [
        (300, clean[1][1], "big"),
        (301, replace_random_words(rng, clean[2][1], 1), "big"),
    ]
    contaminated = (
        302,
        f"{make_random_text(rng, 40)} {benchmark_text} {make_random_text(rng, 40)}",
        "big",
    )
    edge_cases = [
        clean[3],
        (None, make_random_text(rng, 100), "big"),
        (303, None, "big"),
        (304, "", None),
    ]
    labels = [(n, int(n not in range(200, 240))) for n in [*range(0, 240, 2), 303, 304]]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean, *spam, *duplicates, contaminated, *edge_cases],
        labels,
        [(0, benchmark_text)],
    )

    columns, ids_by_stage = docs.columns, {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = scratch.stage(stage_fn(spark, docs, str(tmp_path)))
        assert docs.columns == (
            columns if name != "sharding" else [*columns, "shard", "slot"]
        )
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    assert ids_by_stage["quality"] == [
        None,
        *sorted([*range(200), 3]),
        *range(300, 305),
    ]
    assert ids_by_stage["near_duplicates"] == [*range(200), 302, 303, 304]
    assert ids_by_stage["decontamination"] == [*range(200), 303, 304]
    # Mixing all 50 texts from the small source with 70 from the large gives 0.98 bits of entropy.
    assert len(set(ids_by_stage["mixing"])) == len(ids_by_stage["mixing"]) == 120
    assert set(range(0, 200, 4)) <= set(ids_by_stage["mixing"]) <= set(range(200))
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


@pytest.mark.parametrize("sizes", [(30,), (18, 20, 22), (90, 100, 1, 1)], ids=str)
def test_sufficiently_balanced_sources_are_not_downsampled(spark, tmp_path, sizes):
    rng = Random(2)
    sources = [f"source{n}" for n, size in enumerate(sizes) for _ in range(size)]
    rows = [(n, make_random_text(rng, 20), source) for n, source in enumerate(sources)]
    mixed_df = corpus_pipeline.mix(
        spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)
    )
    assert collect_sorted_tuples(mixed_df) == rows


def test_pipeline_does_not_truncate_very_long_text(spark, tmp_path):
    text = make_random_text(Random(3), 150_000)
    write_tables(
        spark,
        tmp_path,
        [(1, text, None), (2, text, None)],
        [],
        [(0, "some other words")],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "text"
    ) == [(1, text)]


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job", ["formatted_chats", "benchmark_contamination", "shard_manifest"]
)
def test_native_plans_avoid_python_udfs_and_cross_joins(
    spark, sources, monkeypatch, capsys, job
):
    original_store = scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, target: df.explain() or original_store(df, target),
    )
    getattr(jobs, job)(spark, sources["sf0.001"]).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
