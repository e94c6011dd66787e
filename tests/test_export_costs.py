"""Tests for the write and shuffle costs of export jobs."""

import re
from functools import partial

import pytest

from orderloom.audits.jobs import feed_reconciliation
from orderloom.cluster.locations import Location
from orderloom.defaults import RUN_TIME
from orderloom.export.jobs import (
    export_run_ca,
    feed_csv_records,
    recall_export,
    warehouse_feed_us,
)
from orderloom.export.run import prepare_run, run_export
from orderloom.ledger.state import StoredLedger
from orderloom.ledger.subscriptions import set_flags
from orderloom.operators import joins
from orderloom.operators.attributes import pivot_first_values, pivot_attributes
from orderloom.plans import items
from orderloom.plans.boundaries import adjacent_flags, flag_adjacent_lines
from orderloom.plans.jobs import order_lines_us, pending_lines, update_backlog
from orderloom.plans.pending import pending_orders, with_stored_skus
from orderloom.profiles import US
from orderloom.sources import feed_files, ranged, store as stores
from orderloom.sources.archive import Archive
from orderloom.sources.store import read_store
from tests.compare import assert_same_rows, run_spec, records, collect_sorted_tuples
from tests.costs import measure_cost
from tests.shop import make_small_shop, make_base_shop


def test_export_does_not_copy_addresses_of_requested_unpaid_orders(spark, tmp_path):
    shop = make_small_shop()
    shop.order(200, "wc-pending")
    shop.line(200, 200, 501)
    for i in range(2000):
        shop.add("postmeta", 200, "_billing_city", f"City {i}")
    store = read_store(spark, shop.write(tmp_path / "shop"))
    order_ids = spark.range(101, 201)
    export = partial(
        run_export,
        US,
        store,
        str(tmp_path),
        RUN_TIME,
        orders=order_ids.toDF("order_id"),
    )
    assert measure_cost(spark, export).rows_written < 2000
    assert export().went_ahead


@pytest.fixture
def unshuffled_text(monkeypatch):
    """Lower the number of lines per task and fail the test if a job shuffles feed text."""
    monkeypatch.setattr(feed_files, "LINES_PER_TASK", 50)
    monkeypatch.setattr(
        feed_files, "_write_shuffled", lambda *_: pytest.fail("text is shuffled")
    )


def test_reprocessing_order_does_not_copy_amounts(spark, tmp_path):
    shop = make_small_shop()
    output = str(tmp_path / "archive")
    for i in range(2000):
        shop.add("order_itemmeta", 9, "_line_total", str(i))
    update_backlog(spark, shop.write(tmp_path / "before"), output)
    shop.record(103, "regular")
    source = shop.write(tmp_path / "after")
    results = []
    cost = measure_cost(
        spark, lambda: results.append(update_backlog(spark, source, output))
    )
    assert collect_sorted_tuples(results[0], "order_item_id", "action") == [
        (9, "delete")
    ]
    assert cost.rows_written < 2000


@pytest.mark.usefixtures("many_partitions")
def test_item_classification_shuffles_only_lines_referencing_subscriptions(
    spark, tmp_path
):
    shop = make_base_shop()
    for i in range(1, 1001):
        shop.line(i, i, 502 if i <= 2 else 501)
    shop.add("order_itemmeta", 2, "_product_id", "501")
    shop.add("order_itemmeta", 3, "_product_id", "502")
    classified_items = items.item_types(read_store(spark, shop.write(tmp_path)))
    actual = []
    cost = measure_cost(
        spark, lambda: actual.extend(map(tuple, classified_items.collect()))
    )
    assert sorted(actual) == [
        (n, n, "subscription" if n <= 2 else "regular") for n in range(1, 1001)
    ]
    assert cost.rows_shuffled < 100


def get_shuffle_inputs(df, capsys):
    """Return the input columns of each shuffle in the DataFrame's physical plan, as text."""
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("limit", "moves"), [(10**6, 0), (3, 1)])
def test_line_join_shuffles_order_columns_only_for_oversized_orders(
    spark, sources, capsys, monkeypatch, limit, moves
):
    monkeypatch.setattr("orderloom.plans.lines.HUGE_ORDER_LINES", limit)
    expected = run_spec(sources["odd"], "order_lines_us")
    lines = order_lines_us(spark, sources["odd"])
    assert (
        sum("ship_city" in columns for columns in get_shuffle_inputs(lines, capsys))
        == moves
    )
    assert_same_rows(records(lines), expected)


@pytest.mark.usefixtures("many_partitions")
def test_pending_orders_shuffles_lines_ledger_and_headers_once_each(
    spark, sources, capsys
):
    store = read_store(spark, sources["small"])
    backlog = pending_orders(store, items.typed_items(store).localCheckpoint())
    assert len(get_shuffle_inputs(backlog, capsys)) == 3
    actual = collect_sorted_tuples(backlog, "order_id", "line_count", "first_line")
    assert actual == [(101, 3, 1), (102, 2, 7), (103, 1, 9)]


@pytest.mark.usefixtures("many_partitions")
def test_adjacent_lines_are_flagged_and_sorted_in_one_shuffle(spark, capsys):
    lines = spark.range(300).selectExpr(
        *(
            "id * 7 % 300 AS order_item_id",
            "id % 11 DIV 4 AS order_id",
            "'P' AS payment_flag",
        ),
        *(
            "if(id % 5 = 0, 'wc-pending', 'wc-processing') AS status",
            "'customer' AS user_role",
        ),
        "string(id) AS ship_city",
    )
    flagged = flag_adjacent_lines(lines, US, 300)
    flags = adjacent_flags(lines, US)
    assert (
        sum("ship_city" in columns for columns in get_shuffle_inputs(flagged, capsys))
        == 1
    )
    assert [
        tuple(row) for row in flagged.select(*flags.columns).collect()
    ] == collect_sorted_tuples(flags)


@pytest.mark.usefixtures("many_partitions")
def test_sku_join_shuffles_items_only_above_broadcast_threshold(
    spark, sources, capsys, monkeypatch
):
    store = read_store(spark, sources["small"])
    results = []
    for threshold, expected_shuffles in ((1 << 20, 1), (10, 3)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", threshold)
        lines = items.detailed_items(with_stored_skus(store))
        assert (
            sum("item_name" in columns for columns in get_shuffle_inputs(lines, capsys))
            == expected_shuffles
        )
        results.append(records(lines))
    assert_same_rows(*results)


def test_prepare_run_scans_skus_once(spark, sources, tmp_path, monkeypatch):
    scans, original_skus_in = [], stores._skus_in
    monkeypatch.setattr(
        stores, "_skus_in", lambda meta: scans.append(meta) or original_skus_in(meta)
    )
    archive = Archive(Location(spark, str(tmp_path)), US)
    assert prepare_run(
        archive, read_store(spark, sources["small"]), "run", 0, RUN_TIME
    ).went_ahead
    assert len(scans) == 1


def test_initial_table_load_skips_file_lookup(spark, tmp_path, monkeypatch):
    rank_calls, original_rank = [], ranged._rank
    monkeypatch.setattr(
        ranged, "_rank", lambda *args: rank_calls.append(args) or original_rank(*args)
    )
    table = ranged.RangePartitionedTable(
        Location(spark, str(tmp_path)), "id bigint", ["id"]
    )
    table.replace(spark.range(100), "first")
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(100)]
    assert len(rank_calls) == 1


def test_pivot_attributes_ranks_values_without_per_key_structs(spark, capsys):
    ids = [None, -(2**63), -256, -1, 0, 127, 128, 256, 2**63 - 1]
    entries = [
        (row_id, text) for row_id in ids for text in (None, "", "\0", "z", "é\r\n")
    ]
    pairs = [(left, right) for left in entries for right in entries]
    rows = [
        (entity_id, key, *entry)
        for entity_id, pair in enumerate(pairs)
        for entry in pair
        for key in "ax"
    ]
    schema = "owner bigint, meta_key string, meta_id bigint, meta_value string"
    meta = spark.createDataFrame(rows, schema)
    keys = {"absent": "b", "one": "a", "again": "a"}
    pivoted = pivot_attributes(meta, "owner", keys)
    assert_same_rows(records(pivoted), records(pivot_first_values(meta, "owner", keys)))
    pivoted.explain()
    assert "struct(" not in capsys.readouterr().out


@pytest.mark.usefixtures("many_partitions")
def test_closing_subscription_shuffles_unaffected_ledger_rows_only_on_write(
    spark, tmp_path
):
    shop = make_base_shop()
    for order_id in range(2000):
        shop.record(order_id, "subscription", processed=int(order_id > 2))
        shop.record(order_id, "regular", processed=int(order_id > 0))
    store = read_store(spark, shop.write(tmp_path / "shop"))
    ledger = StoredLedger(Archive(Location(spark, str(tmp_path)), US), store)
    cost = measure_cost(
        spark, partial(set_flags, ledger, spark.range(2).toDF("order_id"), True, "shut")
    )
    still_open = collect_sorted_tuples(
        ledger.current().where("processed = 0"), "order_id", "order_type"
    )
    assert still_open == [(0, "regular"), (2, "subscription")]
    assert ledger.current().count() == 4000
    assert cost.rows_shuffled < 4100


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_ids", [1, 1000])
def test_recall_shuffles_unaffected_orders_only_on_write(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    shop, results = make_small_shop(), []
    for order_id in range(1000, 5000):
        shop.record(order_id, "regular")
    shop.record(101, "shipping")
    source = shop.write(tmp_path / "shop")
    output = str(tmp_path)
    run_id = run_export(US, read_store(spark, source), output, RUN_TIME).run
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)
    cost = measure_cost(
        spark, lambda: results.append(recall_export(spark, source, output, run_id))
    )
    assert_same_rows(records(results[0]), records(read_store(spark, source).ledger))
    assert cost.rows_shuffled < 4400


@pytest.mark.usefixtures("many_partitions")
def test_adjacent_flags_computes_all_three_flags_from_one_row_per_line(
    spark, monkeypatch
):
    monkeypatch.setattr("orderloom.operators.sequences.SLICE_ROWS", 100)
    # Interleave one retail order with full slices of an unpaid order and a wholesale order.
    lines = spark.range(3000).selectExpr(
        "id AS order_item_id",
        "if(id DIV 600 % 2 = 0, 0, id DIV 600) AS order_id",
        "if(id DIV 600 = 1, 'wc-pending', 'wc-processing') AS status",
        "if(id DIV 600 = 3, 'wholesale_subscriber', 'customer') AS user_role",
    )
    actual = []
    cost = measure_cost(
        spark, lambda: actual.extend(map(tuple, adjacent_flags(lines, US).collect()))
    )
    assert len(actual) == 3000
    assert sorted(row for row in actual if row[2:] != ("NP", False, False)) == [
        (0, 0, "P", True, True),
        (600, 1, "P", False, False),
        (1200, 0, "P", False, False),
        (1800, 3, "P", True, False),
        (2400, 0, "P", True, False),
    ]
    assert cost.rows_shuffled < 3.5 * 3000


def test_lines_excluded_from_all_feeds_have_text_nulled_before_sort(
    spark, sources, monkeypatch
):
    sort_inputs = []
    monkeypatch.setattr(
        "orderloom.export.run.in_item_order",
        lambda lines, count: sort_inputs.append(lines)
        or feed_files.in_item_order(lines, count),
    )
    summary = export_run_ca(spark, sources["small"])
    assert_same_rows(records(summary), run_spec(sources["small"], "export_run_ca"))
    lines_without_text = sort_inputs[0].where(
        "bill_name IS NULL AND description IS NULL"
    )
    assert collect_sorted_tuples(
        lines_without_text, "order_item_id", "order_id", "order_type"
    ) == [(8, 102, "shipping")]


@pytest.mark.usefixtures("many_partitions")
def test_pending_lines_joins_small_catalogue_without_shuffling_items(spark, tmp_path):
    shop, results = make_small_shop(), []
    for item_id in range(1000, 3000):
        shop.line(item_id, 104, 501)
    source = shop.write(tmp_path)
    cost = measure_cost(spark, lambda: results.append(pending_lines(spark, source)))
    assert_same_rows(records(results[0]), run_spec(source, "pending_lines"))
    assert cost.rows_shuffled < 2.5 * 2000


def test_warehouse_feed_builds_only_shipping_lines_that_add_packaging(spark, tmp_path):
    shop, feeds = make_small_shop(), []
    shop.order(200)
    for item_id in range(1000, 3000):
        shop.item(item_id, 200, "shipping", "Flat Rate", cost=str(item_id))
    source = shop.write(tmp_path)
    cost = measure_cost(spark, lambda: feeds.append(warehouse_feed_us(spark, source)))
    assert_same_rows(records(feeds[0]), run_spec(source, "warehouse_feed_us"))
    assert collect_sorted_tuples(feeds[0].where("order_item_id >= 1000"), "slot") == [
        (-2,),
        (-1,),
    ]
    assert cost.rows_shuffled < 1000
