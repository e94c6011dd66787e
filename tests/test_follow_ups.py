"""Hand-computed tests for post-export jobs: backlog views, closing, renewal, recall and catch-up."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from orderloom.audits.drills import pending_after_export
from orderloom.cli import discover_jobs
from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.export import jobs
from orderloom.export.run import ExportRules, read_instalments, run_export
from orderloom.ledger.jobs import subscription_reopen_due
from orderloom.plans.jobs import pending_lines
from orderloom.profiles import US
from orderloom.sources.archive import Archive, read_current_store, format_run_timestamp
from orderloom.sources.store import read_store
from tests.compare import run_spec, collect_sorted_tuples
from tests.costs import read_file_contents
from tests.shop import ORDER_TIME, make_small_shop, make_base_shop

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 2, 6) for month in (1, 2, 3))


@pytest.fixture
def archive(tmp_path):
    return str(tmp_path / "archive")


def make_subscriptions_shop():
    """Build a shop with orders 1 (reopened, one paid month left), 2 (new), 3 (reopened, unpaid)."""
    shop = make_base_shop()
    for order_id, status in enumerate(
        ["wc-completed", "wc-processing", "wc-on-hold"], 1
    ):
        shop.order(order_id, status)
        shop.line(order_id, order_id, 502, 602)
    shop.line(4, 2, 501)
    shop.record(1, "subscription", 0, (6, 3, 3), datetime(2024, 1, 1))
    shop.record(1, "subscription", 0, (6, 4, 2))
    shop.record(1, "subscription", 0)
    shop.record(3, "subscription", 0, (6, 1, 5))
    return shop


def test_backlog_views_reflect_archived_exports(spark, sources, archive):
    source = sources["small"]
    jobs.export_run_us(spark, source, archive)
    jobs.export_run_ca(spark, source, archive)
    committed_files = {
        subdir: read_file_contents(f"{archive}/store=US/{subdir}")
        for subdir in ("ledger", "feeds")
    }
    # Only the unpaid order's line is still pending; the new subscription has five instalments left.
    expected_counts = dict.fromkeys(
        ("pending_lines", "order_lines_us", "order_lines_ca"), 1
    ) | {
        **dict.fromkeys(
            ("warehouse_feed_us", "merchant_feed_ca", "payments_feed_us"), 0
        ),
        **dict.fromkeys(
            ("pending_line_validation", "feed_reconciliation", "feed_csv_records"), 0
        ),
        **dict.fromkeys(("warehouse_pick_totals", "card_settlement_daily"), 0),
        **{
            "order_anomaly_review": 0,
            "export_backlog_aging": 1,
            "subscription_schedule": 5,
        },
    }

    def count_rows(job_name):
        return discover_jobs()[job_name](spark, source, archive).count()

    assert run_in_parallel(
        spark, *[partial(count_rows, job_name) for job_name in expected_counts]
    ) == list(expected_counts.values())
    assert collect_sorted_tuples(
        discover_jobs()["run_counts"](spark, source, archive)
    ) == [(8, 1, 6, 1, 1, 0, False)]
    assert all(
        read_file_contents(f"{archive}/store=US/{subdir}") == contents
        for subdir, contents in committed_files.items()
    )


def test_pending_after_export_reports_counts_per_order(spark, tmp_path):
    shop = make_small_shop()
    shop.order(106, date=datetime(2024, 8, 1))
    shop.line(12, 106, 501)
    assert collect_sorted_tuples(pending_after_export(spark, shop.write(tmp_path))) == [
        (101, "wc-processing", 0, 0, 0, 0, 5, 0),
        (103, "wc-pending", 1, 0, 0, 0, 0, 0),
        (106, "wc-processing", 1, 3, 1, 1, 0, 1),
    ]


def test_shipped_subscriptions_are_closed_once_per_run(spark, tmp_path, archive):
    shop = make_subscriptions_shop()
    shop.rows["ledger"][1] = (1, "WUS-1", 0, ORDER_TIME, "subscription", 6, 1, 5)
    source = shop.write(tmp_path)
    run_id = format_run_timestamp(JANUARY)
    assert jobs.close_subscriptions(spark, source, archive, run_id).isEmpty()
    jobs.export_run_us(spark, source, archive, JANUARY)
    assert collect_sorted_tuples(
        jobs.close_subscriptions(spark, source, archive, run_id)
    ) == [(1, 3, 2, 4)]
    assert collect_sorted_tuples(pending_lines(spark, source, archive), "order_id") == [
        (3,)
    ]

    subscription_reopen_due(spark, source, archive, JANUARY)
    assert collect_sorted_tuples(
        jobs.close_subscriptions(spark, source, archive, run_id)
    ) == [(1, 3, 2, 4)]
    assert collect_sorted_tuples(pending_lines(spark, source, archive), "order_id") == [
        (1,),
        (3,),
    ]


def test_renewals_ship_one_instalment_per_month_and_can_be_recalled(
    spark, tmp_path, archive
):
    source = make_subscriptions_shop().write(tmp_path)

    def collect_ledger(archive_path=archive):
        return collect_sorted_tuples(
            read_current_store(spark, source, archive_path).ledger.drop("invoice_no")
        )

    # Order 1's bonus ships in its fifth month. Order 2 is due on February 2, not strictly before
    # it, so the February run skips it.
    expected_shipments = {
        JANUARY: [
            (date(2025, 1, 2), 1, False, 1, 6, 0),
            (date(2025, 1, 2), 2, False, 1, 1, 5),
        ],
        FEBRUARY: [],
        MARCH: [(date(2025, 3, 2), 2, True, 1, 2, 4)],
    }
    for run_time, expected in expected_shipments.items():
        assert (
            collect_sorted_tuples(
                jobs.renew_subscriptions(spark, source, archive, run_time)
            )
            == expected
        )
    files_before = read_file_contents(archive)
    for run_time, expected in expected_shipments.items():
        assert (
            collect_sorted_tuples(
                jobs.renew_subscriptions(spark, source, archive, run_time)
            )
            == expected
        )
    assert read_file_contents(archive) == files_before

    # Once the January run is recalled, the March instalment becomes the first for order 2.
    for run_time in (JANUARY, JANUARY, FEBRUARY):
        jobs.recall_export(spark, source, archive, format_run_timestamp(run_time))
        assert [row for row in collect_ledger() if row[0] != 2] == collect_ledger(None)
        assert [row for row in collect_ledger() if row[0] == 2] == [
            (2, 1, MARCH, "subscription", 6, 1, 5)
        ]
    jobs.recall_export(spark, source, archive, format_run_timestamp(MARCH))
    assert collect_ledger() == collect_ledger(None)
    assert files_before.items() < read_file_contents(archive).items()
    assert len(read_file_contents(archive, "_RECALLED")) == 2


def test_recall_replays_instalments_from_later_run(spark, tmp_path, archive):
    source = make_subscriptions_shop().write(tmp_path)
    for run_time in (JANUARY, FEBRUARY):
        jobs.export_run_us(spark, source, archive, run_time)
    ledger_df = jobs.recall_export(
        spark, source, archive, format_run_timestamp(JANUARY)
    )
    assert collect_sorted_tuples(
        ledger_df, "order_id", "processed", "processed_qty", "remaining_qty"
    ) == [
        (1, 0, None, None),
        (1, 0, 6, 0),
        (1, 0, 6, 0),
        (3, 0, 1, 5),
    ]


def test_read_instalments_uses_single_scan_for_multiple_runs(spark, tmp_path, archive):
    store = read_store(spark, make_subscriptions_shop().write(tmp_path))
    run_ids = ("by hand+1", "again")
    for run_id, run_time in zip(run_ids, (JANUARY, FEBRUARY), strict=True):
        run_export(US, store, archive, run_time, ExportRules(min_lines=1), run=run_id)
    us_archive = Archive(Location(spark, archive), US)
    instalments_df = read_instalments(us_archive, *reversed(run_ids))
    assert (
        instalments_df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        == 1
    )
    assert collect_sorted_tuples(instalments_df, "run_number", "order_id") == [
        (0, 1),
        (1, 1),
        (1, 2),
    ]
    assert read_instalments(us_archive).isEmpty()


def test_catch_up_exports_missed_lines_exactly_once(spark, tmp_path, archive):
    shop = make_base_shop()
    for order_id in (1, 2, 3):
        shop.order(order_id)
        shop.line(order_id, order_id, 501)
        shop.record(order_id, "regular")
    # Order 1 was recorded before payment, and its shipping after. Order 2 has a late-arriving line.
    shop.add("order_changes", 1, datetime(2024, 3, 1), "wc-pending")
    shop.add("order_changes", 1, datetime(2024, 4, 1), "wc-processing")
    shop.item(4, 1, "shipping", "Flat Rate", cost="5")
    shop.record(1, "shipping", date=datetime(2024, 4, 1))
    shop.line(5, 2, 501, qty="7")
    expected = [(1, 1, 0, 3, 1, 1), (2, 0, 1, 3, 1, 0)]
    source = shop.write(tmp_path / "first")
    for _ in range(2):
        assert (
            collect_sorted_tuples(jobs.export_catch_up(spark, source, archive))
            == expected
        )

    shop.line(6, 2, 501, qty="8")
    jobs.export_catch_up(spark, shop.write(tmp_path / "later"), archive)
    catch_up_archive = Archive(Location(spark, archive) / "catch_up", US)
    assert collect_sorted_tuples(
        catch_up_archive.read_feed("merchant", catch_up_archive.runs()),
        "run",
        "quantity",
    ) == [
        ("000001", "1"),
        ("000001", "7"),
        ("000002", "8"),
    ]
    assert not Path(archive, "store=US").exists()


def test_catch_up_skips_lines_already_recorded_in_source_ledger(spark, tmp_path):
    shop = make_base_shop()
    for item_id, order_id in enumerate([1, 1, 2, 2, 2]):
        shop.line(item_id, order_id, 501)
    shop.order(1)
    shop.order(2)
    shop.record(1, "regular")
    committed_rows = run_spec(shop.write(tmp_path / "before"), "ledger_commit")
    shop.rows["ledger"] = [tuple(row.values()) for row in committed_rows]
    assert len(committed_rows) == 2
    catch_up_df = jobs.export_catch_up(spark, shop.write(tmp_path / "after"))
    assert collect_sorted_tuples(catch_up_df, "order_id", "late_lines") == [(1, 1)]
