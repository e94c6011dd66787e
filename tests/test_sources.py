"""Test versioned tables, snapshots, the shared scratch directory and source schema validation."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import get_scratch_dir, workspace
from orderloom.export.jobs import export_run_us, store_snapshot_load
from orderloom.sources import versioned
from orderloom.sources.journal import ConcurrentWriteError, Journal
from orderloom.sources.schemas import SchemaError
from orderloom.sources.snapshot import write_snapshot
from orderloom.sources.versioned import VersionedTable
from tests.compare import records, collect_sorted_tuples
from tests.shop import make_small_shop

RUN_TIME = datetime(2025, 1, 1, 6)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "out"))


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


@pytest.mark.parametrize("max_folders", [2, 16])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, folder, monkeypatch, max_folders
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", max_folders)
    table = VersionedTable(folder, ["key"])
    table.update(
        pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d")), "first"
    )
    table.update(pairs(spark, (1, "e"), (4, "f")), "second")
    table.update(pairs(spark), "nothing-new")
    table.update(pairs(spark, (4, None), (2, "g"), (2, "g")), "last")

    assert table.versions.labels() == ["first", "second", "nothing-new", "last"]
    assert collect_sorted_tuples(table.read()) == [
        (1, "e"),
        (2, "g"),
        (2, "g"),
        (3, "d"),
        (3, "d"),
        (4, None),
    ]
    assert collect_sorted_tuples(table.read(0)) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (3, "d"),
    ]


def test_failed_write_preserves_previous_version(spark, folder):
    table = VersionedTable(folder)
    table.update(pairs(spark, (1, "a")), "first")
    error = F.raise_error("made to fail").cast("string")
    failing_df = pairs(spark, (2, "b")).withColumn("value", error)
    with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
        table.replace(failing_df, "broken")
    table.update(pairs(spark, (1, "c")), "appended")
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (1, "c")]


def test_replace_detects_concurrent_write(spark, folder, monkeypatch):
    table = VersionedTable(folder)
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        table.replace(pairs(spark, (1, "faster")), "faster")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.replace(pairs(spark, (1, "slower")), "slower")
    assert collect_sorted_tuples(table.read()) == [(1, "faster")]


def test_journal_detects_concurrent_append_after_existence_check(folder, monkeypatch):
    journal = Journal(folder)
    original_exists = Location.exists

    def exists_with_concurrent_append(location):
        existed = original_exists(location)
        if location.name == "0000000000":
            monkeypatch.undo()
            journal.append(0, "faster", {})
        return existed

    monkeypatch.setattr(Location, "exists", exists_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        journal.append(0, "slower", {})
    assert journal.labels() == ["faster"]
    assert (journal.find("faster"), journal.find("slower")) == (0, None)
    for version in range(1, 10):
        journal.append(version, "slower", {})
        assert (len(journal), journal.find("slower")) == (version + 1, 1)


def test_compacting_small_updates_does_not_rewrite_base_data(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    table = VersionedTable(folder, ["id"], "id")
    for version, size in enumerate([100_000, 5, 4, 3, 2, 1]):
        table.update(
            spark.range(0, size, 1, 1).withColumn("from", F.lit(version)), str(version)
        )
    folders = table.versions[-1]["folders"]
    assert len(folders) <= 3 and folders[:1] == table.versions[0]["folders"]
    assert collect_sorted_tuples(table.read().where("id < 6")) == list(
        enumerate([5, 4, 3, 2, 1, 0])
    )


def test_workspace_deletes_staged_tables_on_exit(spark):
    with workspace(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
    assert not scratch.folder.exists() and scratch.folder.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda posts: posts.drop_columns("post_date"), "no column post_date"),
        (
            lambda posts: posts.set_column(0, "id", posts["id"].cast("string")),
            "id is string",
        ),
    ],
    ids=["missing column", "wrong type"],
)
def test_snapshot_rejects_schema_mismatch(spark, tmp_path, folder, damage, message):
    source = make_small_shop().write(tmp_path / "shop")
    posts_path = Path(source, "posts.parquet")
    pq.write_table(damage(pq.read_table(posts_path)), posts_path)
    with pytest.raises(SchemaError, match=message):
        store_snapshot_load(spark, source, folder.path)
    assert not folder.exists()


@pytest.mark.parametrize("job", [store_snapshot_load, export_run_us])
@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("ledger", "processed"),
        ("ledger", "order_qty"),
        ("posts", "post_date"),
        ("usermeta", "meta_value"),
    ],
)
def test_job_fails_when_one_file_is_missing_a_column(
    spark, tmp_path, folder, job, table, column
):
    source = make_small_shop().write(tmp_path / "shop")
    path = Path(source, f"{table}.parquet")
    rows = pq.read_table(path)
    path.unlink()
    path.mkdir()
    pq.write_table(rows[:-1], path / "a.parquet")
    pq.write_table(rows[-1:].drop_columns(column), path / "b.parquet")
    with pytest.raises(SchemaError, match=f"{table} has no column {column}.*b.parquet"):
        job(spark, source, folder.path)
    assert not folder.exists()


def test_snapshot_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store_snapshot_load(spark, str(tmp_path))
