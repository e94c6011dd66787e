"""End-to-end export tests: the minimum-line threshold, idempotency and failures at each step."""

from datetime import datetime
from pathlib import Path

import pytest

from orderloom.cluster.locations import Location
from orderloom.export import jobs
from orderloom.export.run import LEGACY_RULES, run_export
from orderloom.ledger.state import COUNTERS, StoredLedger
from orderloom.profiles import US
from orderloom.sources.archive import Archive
from orderloom.sources.store import read_store
from tests.compare import collect_sorted_tuples
from tests.costs import read_file_contents
from tests.shop import make_small_shop, make_base_shop

MORNING = datetime(2025, 1, 1, 6)
NOON = datetime(2025, 1, 1, 12)

NO_COUNTERS = (None, None, None)
LEDGER_BEFORE = [(104, "regular", *NO_COUNTERS)]
LEDGER_AFTER = [
    (101, "regular", *NO_COUNTERS),
    (101, "shipping", *NO_COUNTERS),
    (101, "subscription", 6, 1, 5),
    (102, "regular", *NO_COUNTERS),
    (102, "shipping", *NO_COUNTERS),
    *LEDGER_BEFORE,
]
PUBLISHED = [(101, "WUS-101", 4, 3, 1), (102, "WUS-102", 1, 2, 1)]


@pytest.fixture
def store(spark, sources):
    return read_store(spark, sources["small"])


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(Location(spark, str(tmp_path / "archive")), US)


def read_ledger_rows(archive, store):
    ledger = StoredLedger(archive, store)
    return collect_sorted_tuples(ledger.current(), "order_id", "order_type", *COUNTERS)


def fail(*_):
    raise OSError("made to fail")


def test_legacy_rules_record_unpaid_orders(store, archive):
    run_export(US, store, archive.output.path, MORNING, LEGACY_RULES)
    assert read_ledger_rows(archive, store) == sorted(
        [*LEDGER_AFTER, (103, "regular", *NO_COUNTERS)]
    )


def test_export_skips_single_line_and_writes_only_headers_for_two_unpaid_lines(
    spark, archive, tmp_path
):
    shop = make_base_shop()
    shop.order(1, "wc-pending")
    shop.line(1, 1, 501)
    assert jobs.export_run_us(
        spark, shop.write(tmp_path / "one"), archive.output.path
    ).isEmpty()
    assert not archive.output.exists()

    shop.line(2, 1, 501)
    summary = jobs.export_run_us(
        spark, shop.write(tmp_path / "two"), archive.output.path
    )
    assert collect_sorted_tuples(summary) == [(1, "WUS-1", "wc-pending", 0, 0, 0, 0)]
    files = Path(archive.folder.path).rglob("*.csv")
    assert [file.read_bytes().count(b"\r\n") for file in files] == [1, 1, 1]


def test_backfill_is_idempotent(spark, sources, archive):
    first_result = collect_sorted_tuples(
        jobs.export_backfill(spark, sources["small"], archive.output.path)
    )
    files_before = read_file_contents(archive.folder.path)
    assert first_result == [
        ("2024-03", "merchant", 6, 3),
        ("2024-03", "payments", 3, 3),
        ("2024-03", "warehouse", 8, 3),
    ]
    assert (
        collect_sorted_tuples(
            jobs.export_backfill(spark, sources["small"], archive.output.path)
        )
        == first_result
    )
    assert read_file_contents(archive.folder.path) == files_before
    assert not archive.ledger_folder.exists()


def test_export_history_returns_expected_counts(spark, tmp_path):
    shop = make_small_shop()
    shop.order(106, "wc-completed", datetime(2024, 8, 1))
    shop.line(12, 106, 501)
    feed_counts = [
        row[:2] + row[3:]
        for row in collect_sorted_tuples(
            jobs.export_history(spark, shop.write(tmp_path))
        )
    ]
    july = "240701-06-00-00"
    january = "250101-06-00-00"
    # Each line below lists one run's merchant, payments and warehouse feeds.
    assert feed_counts == [
        *[("CA", july, 3, 1), ("CA", july, 2, 2), ("CA", july, 4, 1)],
        *[("CA", january, 0, 0), ("CA", january, 1, 1), ("CA", january, 0, 0)],
        *[("US", july, 5, 2), ("US", july, 2, 2), ("US", july, 5, 2)],
        *[("US", january, 1, 1), ("US", january, 1, 1), ("US", january, 3, 1)],
    ]


def test_canadian_exports_return_expected_counts(spark, tmp_path):
    shop = make_base_shop()
    statuses = ["wc-processing", "wc-completed", "wc-processing", "trash"]
    for order_id, status in enumerate(statuses, 1):
        shop.order(order_id, status)
    for item_id, order_id in enumerate([1, 2, 1, 3, 4], 1):
        shop.line(item_id, order_id, 501)
    shop.line(6, 1, 502, 602)
    shop.add("referrals", "1", "woocommerce", "4.00", 1)
    source = shop.write(tmp_path)
    counts = [
        row[3:] for row in collect_sorted_tuples(jobs.export_run_ca(spark, source))
    ]
    assert counts == [(4, 3, 1, 2), (0, 0, 1, 1), (2, 1, 1, 1), (0, 0, 0, 0)]
    # Order 1's lines are split twice by other orders, but only once by an order in the goods feeds.
    assert collect_sorted_tuples(jobs.export_run_ca_legacy_rules(spark, source)) == [
        (1, "WCA-1", "wc-processing", 5, 3, 3, 2, 2),
        (2, "WCA-2", "wc-completed", 0, 0, 1, 0, 1),
        (3, "WCA-3", "wc-processing", 2, 1, 1, 0, 1),
        (4, "WCA-4", "trash", 0, 0, 0, 0, 1),
    ]
