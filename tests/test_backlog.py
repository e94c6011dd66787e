"""Tests that the stored backlog and incremental exports match a full recomputation."""

from datetime import datetime
from functools import partial

import pytest

from orderloom.cluster.locations import Location
from orderloom.export.jobs import export_incremental, recall_export
from orderloom.plans import backlog
from orderloom.plans.jobs import stored_pending_lines, stored_run_counts, update_backlog
from orderloom.profiles import CA
from orderloom.sources import ranged
from orderloom.sources.archive import Archive, format_run_timestamp
from tests.compare import assert_same_rows, run_spec, records, collect_sorted_tuples
from tests.costs import measure_cost, read_file_contents
from tests.shop import make_large_shop, make_small_shop

MORNING = datetime(2025, 1, 1, 6)
NOON = datetime(2025, 1, 1, 12)


def update_and_verify_backlog(spark, source, output):
    """Update the backlog, check it against the source and its ledger, and return the changes."""
    changes = collect_sorted_tuples(
        update_backlog(spark, source, output), "order_item_id", "action"
    )
    for job, spec in (
        (stored_pending_lines, "pending_lines"),
        (stored_run_counts, "run_counts"),
    ):
        assert_same_rows(records(job(spark, output)), run_spec(source, spec))
    return changes


def test_backlog_update_applies_all_change_types(spark, tmp_path, monkeypatch):
    shop = make_small_shop()
    output = str(tmp_path / "archive")
    shop.post(503, "product", _sku="SK:300")
    for order_id, product_id in ((106, 503), (107, 501), (108, 501), (109, 501)):
        shop.order(order_id)
        shop.line(order_id, order_id, product_id)
        shop.record(order_id, "regular")
    changes = update_and_verify_backlog(spark, shop.write(tmp_path / "first"), output)
    assert changes == [(n, "insert") for n in (1, 2, 3, 7, 8, 9)]

    # Change a SKU to a subscription SKU, and point a recorded order's line at another product.
    shop.set("postmeta", shop.rows["postmeta"][-1][0], meta_value="SK:300-sub")
    product_meta_id = next(
        row[0]
        for row in shop.rows["order_itemmeta"]
        if row[1:3] == (107, "_product_id")
    )
    shop.set("order_itemmeta", product_meta_id, meta_value="502")
    # Fail this update after the replica has advanced, so the next one must apply both batches.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backlog, "_reworked", lambda *_: 1 / 0)
        update_backlog(spark, shop.write(tmp_path / "second"), output)

    shop.line(20, 104, 501)
    shop.item(21, 104, "shipping", "Flat Rate")
    shop.remove("order_items", 1)
    shop.set("posts", 103, post_status="wc-completed")
    shop.remove("posts", 102)
    shop.set("posts", 105, post_type="shop_order")
    shop.set("ledger", 108, processed=0)
    source = shop.write(tmp_path / "third")
    assert update_and_verify_backlog(spark, source, output) == [
        *[(1, "delete"), (2, "update"), (7, "delete"), (8, "delete"), (9, "update")],
        *[(n, "insert") for n in (11, 21, 106, 107, 108)],
    ]
    files_before = read_file_contents(output)
    assert update_and_verify_backlog(spark, source, output) == []
    assert read_file_contents(output) == files_before


def test_incremental_export_matches_full_export_before_and_after_recall(
    spark, sources, tmp_path
):
    source, output = sources["odd"], str(tmp_path)
    export = partial(export_incremental, spark, source, output, profile=CA)
    assert_same_rows(records(export(MORNING)), run_spec(source, "export_run_ca"))
    files_before = read_file_contents(output)
    export(MORNING)
    assert read_file_contents(output) == files_before

    recall_export(spark, source, output, format_run_timestamp(MORNING), CA)
    assert_same_rows(records(export(NOON)), run_spec(source, "export_run_ca"))
    assert files_before.items() <= read_file_contents(output).items()
    assert len(Archive(Location(spark, output), CA).replica.versions) == 1


def test_update_cost_does_not_scale_with_history_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranged, "MIN_FILE_ROWS", 4096)

    def measure_update_cost(order_count):
        shop = make_large_shop(order_count)
        base_dir = tmp_path / str(order_count)
        update_backlog(spark, shop.write(base_dir / "before"), str(base_dir))
        shop.order(1000 + order_count)
        shop.line(1000 + order_count, 1000 + order_count, 501)
        shop.add("postmeta", 10**6 + 1500, "_sku", "unused")
        first_sku_meta_id = next(
            row[0] for row in shop.rows["postmeta"] if row[1] == 10**6 + 1500
        )
        shop.set("postmeta", first_sku_meta_id, meta_value="SK-sub")
        source = shop.write(base_dir / "after")
        cost = measure_cost(
            spark, partial(update_backlog, spark, source, str(base_dir))
        )
        lines = stored_pending_lines(spark, str(base_dir))
        assert collect_sorted_tuples(lines, "order_id") == [
            (1500,),
            (1000 + order_count,),
        ]
        return cost

    small_cost = measure_update_cost(4096)
    large_cost = measure_update_cost(40_960)
    assert large_cost.rows_shuffled < 1.5 * small_cost.rows_shuffled, (
        small_cost,
        large_cost,
    )
    assert large_cost.rows_written < 1.5 * small_cost.rows_written, (
        small_cost,
        large_cost,
    )
