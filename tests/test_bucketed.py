"""Tests that bucketed snapshots preserve rows, avoid shuffles and handle skewed keys."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.export.jobs import store_snapshot_bucketed
from orderloom.operators.attributes import pivot_attributes
from orderloom.plans import jobs
from orderloom.plans.items import ITEM_KEYS, exportable_items, with_item_attributes
from orderloom.sources.schemas import DATABASE_TABLES
from orderloom.sources.store import read_store
from tests.compare import assert_same_rows, run_spec, records, collect_sorted_tuples
from tests.odd_shop import make_edge_case_shop

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory):
    """Return edge-case source and snapshot paths, with attributes skewed to one order and item."""
    shop = make_edge_case_shop()
    base_dir = tmp_path_factory.mktemp("bucketed")
    shop.order(700)
    shop.item(700_000, 700, "shipping", "Flat Rate")
    for i in range(6000):
        shop.add("postmeta", 700, "_paid_date" if i % 2 else f"_log_{i}", str(i))
        shop.add("order_itemmeta", 700_000, "cost", str(i))
    source = shop.write(base_dir / "shop")
    load_stats = store_snapshot_bucketed(spark, source, str(base_dir))
    assert_same_rows(records(load_stats), run_spec(source, "store_snapshot_load"))
    (snapshot,) = base_dir.glob("store=US/snapshots/*")
    return source, str(snapshot)


def test_snapshot_preserves_all_rows_and_needs_no_catalog(spark, shops):
    store, snapshot = (read_store(spark.newSession(), path) for path in shops)
    for table in DATABASE_TABLES:
        assert_same_rows(records(snapshot.table(table)), records(store.table(table)))
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("job", ["order_attributes", "customer_roles", "sku_catalogue"])
def test_pivots_and_joins_avoid_shuffle_and_sort(spark, shops, capsys, job):
    df = getattr(jobs, job)(spark, shops[1])
    df.explain()
    assert not re.search("Exchange|Sort ", capsys.readouterr().out)
    assert_same_rows(records(df), run_spec(shops[0], job))


def test_item_attribute_join_avoids_shuffle(spark, shops, capsys):
    store = read_store(spark, shops[1])
    with_item_attributes(exportable_items(store), store, *ITEM_KEYS).explain()
    assert "Exchange" not in capsys.readouterr().out
    extras = jobs.order_extras(spark, shops[1])
    assert_same_rows(records(extras), run_spec(shops[0], "order_extras"))


def test_hot_key_does_not_skew_buckets_or_lose_unknown_attributes(spark, shops):
    for table in ("postmeta", "order_itemmeta"):
        files = Path(shops[1], table, "buckets").glob("*.parquet")
        row_counts = [pq.read_metadata(file).num_rows for file in files]
        assert len(row_counts) == 8 and max(row_counts) < 1200
    meta = read_store(spark, shops[1]).attributes("postmeta", ["_log_42"])
    assert collect_sorted_tuples(
        pivot_attributes(meta, "post_id", {"log": "_log_42"})
    ) == [(700, "42")]
