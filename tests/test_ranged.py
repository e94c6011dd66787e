"""Test range-partitioned tables against an in-memory model, and the ledger built on them."""

import operator
from datetime import datetime
from itertools import pairwise
from random import Random

import pytest

from orderloom.cluster.locations import Location
from orderloom.export.jobs import recall_export
from orderloom.export.run import run_export
from orderloom.operators.joins import IdFilter
from orderloom.profiles import US
from orderloom.sources import ranged
from orderloom.sources.archive import Archive
from orderloom.sources.journal import ConcurrentWriteError
from orderloom.sources.ranged import RangePartitionedTable
from orderloom.sources.store import read_store
from tests.compare import assert_same_rows, run_spec, records, collect_sorted_tuples
from tests.costs import measure_cost
from tests.shop import make_large_shop

SCHEMA = "owner bigint, id bigint"


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranged, "MIN_FILE_ROWS", 50)
    return Location(spark, str(tmp_path / "table"))


def make_toggle_edit(keys_df):
    """Return an edit function that deletes each key if it exists and inserts it otherwise."""
    return lambda df: df.exceptAll(keys_df).union(keys_df.exceptAll(df))


def test_edits_keep_ranges_disjoint_and_rewrite_only_affected_files(spark, folder):
    rng = Random(1)
    table = RangePartitionedTable(folder, SCHEMA, ["owner", "id"])
    expected = {(7 if n % 3 == 0 else n // 4, n) for n in range(900)}
    table.replace(spark.createDataFrame(list(expected), SCHEMA), "first")
    initial_rows = sorted(expected)
    edits = [
        {(7, 10**6), (-(2**63), 0), (2**63 - 1, 2**63 - 1)},
        {*rng.sample(initial_rows, 2), *((100, -n) for n in range(120))},
        set(initial_rows[100:200]),
    ]
    for keys in edits:
        previous_paths = table.state().paths
        keys_df = spark.createDataFrame(list(keys), SCHEMA)
        table.edit(keys_df, make_toggle_edit(keys_df), "edited")
        expected ^= keys
        state = table.state()
        assert collect_sorted_tuples(state.rows) == sorted(expected)
        assert all(a.last < b.first for a, b in pairwise(state.files))
        assert max(file.rows for file in state.files) <= 100
        assert 0 < len(set(previous_paths) - set(state.paths)) <= 4
    assert collect_sorted_tuples(table.read(0)) == initial_rows
    with pytest.raises(ConcurrentWriteError):
        table.edit(keys_df, make_toggle_edit(keys_df), "late", version=1)


def test_lookup_prunes_files_by_key_range(spark, folder, monkeypatch):
    table = RangePartitionedTable(folder, "owner bigint", ["owner"])
    table.replace(
        spark.range(0, 1200, 1, 8).selectExpr("if(id % 3 = 0, 600, id) AS owner"), "all"
    )
    assert max(file.rows for file in table.state().files) <= 100

    def count_files_read(ids, expected_row_count):
        counts = []
        cost = measure_cost(
            spark, lambda: counts.append(table.state().near("owner", ids).count())
        )
        assert counts == [expected_row_count]
        return cost.files

    boundary_ids = IdFilter.of(
        spark.createDataFrame([(1,), (1199,), (5000,)], "id bigint"), "id"
    )
    assert count_files_read(boundary_ids.with_gaps(), 2) == 2
    assert 4 <= count_files_read(IdFilter.of(spark.range(600, 601), "id"), 400) <= 10
    # IDs too scattered to fit in MAX_RANGES ranges are matched to files individually.
    monkeypatch.setattr(ranged, "MAX_RANGES", 1)
    assert count_files_read(boundary_ids, 2) == 2


def test_export_and_recall_rewrite_only_affected_ledger_ranges(
    spark, folder, tmp_path, capsys
):
    source = make_large_shop(1000, pending=3).write(tmp_path / "shop")
    archive = Archive(folder, US)
    store = read_store(spark, source)
    archive.ledger.replace(store.ledger, "history")
    initial_paths = set(archive.ledger.state().paths)

    report = run_export(US, store, folder.path, datetime(2025, 1, 1, 6))
    assert_same_rows(records(archive.ledger.read()), run_spec(source, "ledger_commit"))
    recalled = recall_export(spark, source, folder.path, report.run)
    assert_same_rows(records(recalled), records(store.ledger))
    assert (
        len(initial_paths) >= 19
        and len(initial_paths - set(archive.ledger.state().paths)) == 1
    )
    recalled.explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("count", "is_before"), [(1, operator.le), (8, operator.lt), (4100, operator.le)]
)
def test_key_to_file_lookup_uses_whole_stage_codegen(spark, capsys, count, is_before):
    bounds = sorted([n // 5, n % 3] for n in range(count))
    keys = [[owner, n] for owner in (-1, 0, 1, 409, 819, 820) for n in range(-1, 4)]
    keys_df = spark.createDataFrame(keys, SCHEMA)
    ranked = ranged._rank(keys_df, "place", bounds, ["owner", "id"], is_before)
    assert collect_sorted_tuples(ranked) == [
        (*key, sum(is_before(b, key) for b in bounds)) for key in keys
    ]
    ranked.explain()
    project_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "Project" in line
    ]
    assert project_nodes and all("*(1) Project" in line for line in project_nodes)
