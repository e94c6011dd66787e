"""Test change data capture (CDC) for shop tables, including its I/O and shuffle costs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.cluster.locations import Location
from orderloom.export.jobs import refresh_snapshot
from orderloom.operators import joins
from orderloom.plans.jobs import run_counts
from orderloom.profiles import US
from orderloom.sources import capture, ranged
from orderloom.sources.archive import Archive
from orderloom.sources.replica import Replica
from orderloom.sources.schemas import DATABASE_TABLES, SchemaError
from orderloom.sources.snapshot import read_changed_rows, refresh_replica
from orderloom.sources.store import Store, read_store
from tests.compare import assert_same_rows, run_spec, records, collect_sorted_tuples
from tests.costs import measure_cost, read_file_contents
from tests.shop import make_large_shop, make_small_shop, write_table


def make_edited_shop():
    shop = make_small_shop()
    shop.set("posts", 103, post_status="wc-processing")
    shop.set("postmeta", 1, meta_value="sk:100-reg")
    shop.set("order_items", 9, order_id=102)
    shop.set("referrals", 1, reference="not a number")
    shop.remove("order_items", 10)
    shop.rows["order_itemmeta"] += [(-(2**63), 1, None, None), (2**63 - 1, 1, None, "")]
    shop.record(104, "regular")
    return shop


EXPECTED_CHANGES = [
    ("order_itemmeta", -(2**63), "insert"),
    ("order_itemmeta", 2**63 - 1, "insert"),
    ("order_items", 9, "update"),
    ("order_items", 10, "delete"),
    ("postmeta", 1, "update"),
    ("posts", 103, "update"),
    ("referrals", 1, "update"),
]


def assert_same_tables(spark, replica_path, source_path):
    actual = read_store(spark, replica_path)
    expected = read_store(spark, source_path)
    for table in DATABASE_TABLES:
        assert_same_rows(records(actual.table(table)), records(expected.table(table)))


def test_refresh_records_changes_and_commits_atomically(spark, tmp_path, monkeypatch):
    old = make_small_shop().write(tmp_path / "old")
    new = make_edited_shop().write(tmp_path / "new")
    output = str(tmp_path / "archive")
    replica = Archive(Location(spark, output), US).replica
    apply_changes = capture.with_changes
    assert refresh_snapshot(spark, old, output).isEmpty()

    def fail_on_order_items(table, changes, row_id):
        if row_id == "order_item_id":
            raise OSError("made to fail")
        return apply_changes(table, changes, row_id)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(capture, "with_changes", fail_on_order_items)
        refresh_snapshot(spark, new, output)
    assert_same_tables(spark, replica.folder.path, old)

    assert (
        collect_sorted_tuples(refresh_snapshot(spark, new, output)) == EXPECTED_CHANGES
    )
    assert_same_tables(spark, replica.folder.path, new)
    assert_same_rows(
        records(run_counts(spark, replica.folder.path)), run_spec(new, "run_counts")
    )
    order_id_changes = replica.changes("order_items", [1]).selectExpr(
        "old.order_id a", "new.order_id b"
    )
    assert collect_sorted_tuples(order_id_changes) == [(103, 102), (104, None)]

    contents_before = read_file_contents(output)
    for source in (new, make_edited_shop().write(tmp_path / "written again")):
        assert refresh_snapshot(spark, source, output).isEmpty()
    assert read_file_contents(output) == contents_before


def test_refresh_from_in_memory_source_detects_changes_a_naive_hash_misses(
    spark, tmp_path
):
    replica = Replica(Location(spark, str(tmp_path)))

    def refresh(*meta_pairs):
        rows = [(row_id, 7, *pair) for row_id, pair in enumerate(meta_pairs)]
        schema = "umeta_id bigint, user_id bigint, meta_key string, meta_value string"
        store = Store(spark, lambda _: spark.createDataFrame(rows, schema))
        return collect_sorted_tuples(
            read_changed_rows(replica, [refresh_replica(replica, store, ["usermeta"])])
        )

    assert refresh(("a", None), ("b", "c")) == []
    assert refresh((None, "a"), ("b", "c")) == [("usermeta", 0, "update")]
    assert refresh(("b", "c"), (None, "a")) == [
        ("usermeta", n, "update") for n in (0, 1)
    ]
    assert refresh() == [("usermeta", n, "delete") for n in (0, 1)]


def test_refresh_reads_only_new_files_and_rewrites_only_their_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranged, "MIN_FILE_ROWS", 4096)
    rows = make_large_shop(20_000).rows["postmeta"]
    table_dir = tmp_path / "shop" / "postmeta.parquet"
    for start in range(0, len(rows), 4000):
        write_table(
            "postmeta", rows[start : start + 4000], table_dir / f"{start}.parquet"
        )
    replica = Replica(Location(spark, str(tmp_path / "replica")))

    def refresh():
        return refresh_replica(
            replica, read_store(spark, str(table_dir.parent)), ["postmeta"]
        )

    refresh()
    new_rows = [(len(rows) + 1, 20_999, "_paid_date", "today")]
    write_table("postmeta", new_rows, table_dir / "news.parquet")
    cost = measure_cost(spark, refresh)
    assert (
        collect_sorted_tuples(replica.changes("postmeta", [1]).select("new.*"))
        == new_rows
    )
    assert cost.files <= 3 and cost.rows_written < len(rows) / 8
    # Allow for one source file, a few Parquet pages, and the old and new versions of one range.
    # The range size depends on sampling.
    assert cost.rows_read < 4000 + 5 * 1024 + 2 * cost.rows_written

    Path(table_dir, "0.parquet").unlink()
    assert (
        collect_sorted_tuples(replica.changes("postmeta", [refresh()]).select("old.*"))
        == rows[:4000]
    )
    invalid_table = pq.read_table(table_dir / "news.parquet").drop_columns("meta_key")
    pq.write_table(invalid_table, table_dir / "faulty.parquet")
    with pytest.raises(SchemaError, match="no column meta_key"):
        refresh()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_ids", [2, 1000])
def test_scattered_changes_shuffle_table_only_for_rewrite(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)
    replica = Replica(Location(spark, str(tmp_path / "replica")))
    num_rows = 300_000
    old_rows = {n: (n, n // 30, "key", "old") for n in range(num_rows) if n % 3000 != 0}
    new_rows = {
        n: (n, n // 30, "key", "old" if n % 1000 else None) for n in range(num_rows)
    }
    new_rows = {n: row for n, row in new_rows.items() if n % 3000 != 2000}

    def refresh(name, rows_by_id):
        write_table(
            "postmeta", [*rows_by_id.values()], tmp_path / name / "postmeta.parquet"
        )
        return refresh_replica(
            replica, read_store(spark, str(tmp_path / name)), ["postmeta"]
        )

    refresh("old", old_rows)
    cost = measure_cost(spark, lambda: refresh("new", new_rows))
    actions = ("insert", "update", "delete")
    expected = [(n, actions[n // 1000 % 3]) for n in range(0, num_rows, 1000)]
    assert (
        collect_sorted_tuples(replica.changes("postmeta", [1]), "row_id", "action")
        == expected
    )
    assert collect_sorted_tuples(read_store(spark, replica.folder.path).postmeta) == [
        *new_rows.values()
    ]
    assert cost.rows_shuffled < 1.5 * num_rows
