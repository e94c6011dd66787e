"""Tests for audit, report and fact jobs against hand-computed results for a synthetic shop."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.cli import discover_jobs
from tests.compare import collect_sorted_tuples
from tests.shop import RETAIL_ROLE, WHOLESALE_ROLE, Shop

JAN, MAR = date(2024, 1, 1), date(2024, 3, 1)
FIRST = datetime(2024, 1, 10, 9)
SECOND = datetime(2024, 1, 10, 9, 10)
THIRD = datetime(2024, 1, 17)
FOURTH = datetime(2024, 3, 5)
FIFTH = datetime(2024, 12, 24, 23)
RECORDED = datetime(2024, 3, 6)
PAID = datetime(2024, 3, 7)
EDITED = datetime(2024, 3, 8)
PROCESSING = "wc-processing"
COMPLETED = "wc-completed"
PENDING = "wc-pending"
SHIPPING = "SHIPPING - FLAT"


def make_example_shop() -> Shop:
    """Build a shop where order 2 duplicates 1, 3 is wholesale, 4 is recorded and 5 is unpaid."""
    shop = Shop()
    for post_id, sku in [(501, "A:1-reg"), (502, "B"), (503, "A-1")]:
        shop.post(post_id, "product", _sku=sku)
    shop.add("usermeta", 7, "wpxa_capabilities", RETAIL_ROLE)
    shop.add("usermeta", 8, "wpxa_capabilities", WHOLESALE_ROLE)

    keys = (
        "_customer_user",
        "_billing_email",
        "_billing_phone",
        "_order_total",
        "_order_tax",
    )
    keys += ("_shipping_address_1", "_shipping_state", "_wc_moneris_card_type")
    for order_id, status, order_time, *values in [
        (
            1,
            PROCESSING,
            FIRST,
            "7",
            "Pat@x",
            "0000000",
            "38",
            "3",
            "1 Elm St.",
            "ny",
            "VISA",
        ),
        (
            2,
            PROCESSING,
            SECOND,
            "0",
            " pat@x",
            "5550100",
            "38.00",
            "3",
            "1 Elm Str",
            "NY ",
            "visa",
        ),
        (
            3,
            COMPLETED,
            THIRD,
            "8",
            "shop@x",
            "000-0000",
            "n/a",
            None,
            "2 Elm St",
            "NY",
            None,
        ),
        (
            4,
            PROCESSING,
            FOURTH,
            "7",
            "new@x",
            None,
            "10.01",
            "0",
            "1 elm st",
            "VT",
            "mc",
        ),
        (5, PENDING, FIFTH, "0", "", "(555) 0100", "0.00005", "0", None, None, None),
    ]:
        address = {
            "_shipping_city": "Town",
            "_shipping_postcode": "100",
            "_shipping_country": "us",
        }
        meta = dict(zip(keys, values, strict=True))
        shop.order(
            order_id, status, order_time, **meta, **address, _order_currency="usd"
        )
    shop.add("postmeta", 1, "_order_total", "99")
    shop.post(9, "shop_order_refund", date=EDITED, parent=4, _refund_amount="6.50")
    shop.post(10, "shop_order_refund", date=None, parent=4, _refund_amount="$1")
    shop.post(11, "shop_order_refund", parent=501, _refund_amount="1")

    for order_id, first_item_id, quantity in (
        (1, 10, "1"),
        (2, 20, "1"),
        (3, 30, "1.5"),
    ):
        shop.line(first_item_id, order_id, 501, qty="2", total="20", tax="2")
        shop.line(first_item_id + 1, order_id, 502, qty=quantity, total="10", tax="1")
    shop.add("order_itemmeta", 10, "_line_subtotal", "24")
    shop.item(12, 1, "shipping", "Flat Rate", cost="2")
    shop.item(13, 1, "tax", "US-NY-STATE-1")
    shop.item(14, 1, "coupon", "old")
    shop.item(15, 1, "coupon", " SAVE")
    shop.item(22, 1, "shipping", "Flat Rate", cost="3")
    shop.item(23, 2, "coupon", "save")
    shop.line(40, 4, 503, total="10")
    shop.line(50, 5, 502, qty="two", total="")
    shop.line(90, 9, 503, qty="-1", total="-5", tax="-0.5")

    referrals = [
        ("1", "9", 1),
        ("01", "4", 2),
        ("2", "x", 2),
        ("77", "1", 1),
        ("one", "1", 1),
    ]
    for reference, amount, affiliate_id in referrals:
        shop.add("referrals", reference, "woocommerce", amount, affiliate_id)
    shop.record(4, "regular", date=RECORDED)
    shop.record(4, "regular", 0, (1, None, None), RECORDED)
    shop.rows["ledger"].append((77, "WCA-77", 1, RECORDED, "subscription", 6, 1, 4))
    changes = [(4, PAID, PROCESSING), (4, FOURTH, PENDING), (4, RECORDED, PENDING)]
    changes += [
        (4, EDITED, None),
        (5, FIFTH, COMPLETED),
        (6, FIFTH, PENDING),
        (9, PAID, "trash"),
    ]
    for change in changes:
        shop.add("order_changes", *change)
    shop.rows["order_changes"] *= 2
    return shop


RETAIL = (True, 7, "retail")
EXPECTED = {
    "order_facts": [
        (1, FIRST, JAN, PROCESSING, True, 7, "pat@x", "retail", None, "USD", "US", "NY")
        + (38, 3, None),
        (
            2,
            SECOND,
            JAN,
            PROCESSING,
            True,
            None,
            "pat@x",
            "retail",
            None,
            "USD",
            "US",
            "NY",
        )
        + (38, 3, None),
        (
            3,
            THIRD,
            JAN,
            COMPLETED,
            True,
            8,
            "shop@x",
            "wholesale",
            None,
            "USD",
            "US",
            "NY",
        )
        + (None, None, None),
        (
            4,
            FOURTH,
            MAR,
            PROCESSING,
            True,
            7,
            "new@x",
            "retail",
            None,
            "USD",
            "US",
            "VT",
        )
        + (Decimal("10.01"), 0, None),
        (
            5,
            FIFTH,
            date(2024, 12, 1),
            PENDING,
            False,
            None,
            None,
            "retail",
            None,
            "USD",
            "US",
            "",
        )
        + (Decimal("0.0001"), 0, None),
    ],
    "line_facts": [
        (10, 1, FIRST, JAN, *RETAIL, "USD", "regular", "A-1", True, 2, 20, 2),
        (11, 1, FIRST, JAN, *RETAIL, "USD", "regular", "B", True, 1, 10, 1),
        (12, 1, FIRST, JAN, *RETAIL, "USD", "shipping", SHIPPING, False, 1, 2, 0),
        (
            20,
            2,
            SECOND,
            JAN,
            True,
            None,
            "retail",
            "USD",
            "regular",
            "A-1",
            True,
            2,
            20,
            2,
        ),
        (
            21,
            2,
            SECOND,
            JAN,
            True,
            None,
            "retail",
            "USD",
            "regular",
            "B",
            True,
            1,
            10,
            1,
        ),
        (22, 1, FIRST, JAN, *RETAIL, "USD", "shipping", SHIPPING, False, 1, 3, 0),
        (
            30,
            3,
            THIRD,
            JAN,
            True,
            8,
            "wholesale",
            "USD",
            "regular",
            "A-1",
            True,
            2,
            20,
            2,
        ),
        (
            31,
            3,
            THIRD,
            JAN,
            True,
            8,
            "wholesale",
            "USD",
            "regular",
            "B",
            True,
            1.5,
            10,
            1,
        ),
        (40, 4, FOURTH, MAR, *RETAIL, "USD", "regular", "A-1", True, 1, 10, 0),
        (
            50,
            5,
            FIFTH,
            date(2024, 12, 1),
            False,
            None,
            "retail",
            "USD",
            "regular",
            "B",
            True,
        )
        + (None, None, 0),
    ],
    "order_status_merge": [
        (1, FIRST, PROCESSING, None, "keep"),
        (2, SECOND, PROCESSING, None, "keep"),
        (3, THIRD, COMPLETED, None, "keep"),
        (4, FOURTH, PROCESSING, PAID, "keep"),
        (5, FIFTH, COMPLETED, FIFTH, "update"),
        (6, None, PENDING, FIFTH, "insert"),
    ],
    "order_status_history": [
        (4, 1, PENDING, FOURTH, PAID),
        (4, 2, PROCESSING, PAID, None),
        (5, 1, COMPLETED, FIFTH, None),
        (6, 1, PENDING, FIFTH, None),
        (9, 1, "trash", PAID, None),
    ],
    "refund_credit_notes": [
        (9, 0, 4, "WUS-4", EDITED, "USD", None, None, -1, None),
        (9, 1, 4, "WUS-4", EDITED, "USD", "A-1", -1, -5, -0.5),
        (10, 0, 4, "WUS-4", None, "USD", None, None, None, None),
    ],
    "ledger_audit": [
        (4, "regular", 2, False, False, False, True, True, False),
        (77, "subscription", 1, True, True, True, False, False, True),
    ],
    "orders_recorded_unpaid": [(4, RECORDED, PENDING, PROCESSING, PAID)],
    "orders_changed_after_export": [(4, PROCESSING, RECORDED, 1, 2, 6.5)],
    "store_integrity_audit": [
        ("order_items", 90, "not_an_order"),
        ("referrals", 4, "no_order"),
        ("referrals", 5, "bad_reference"),
    ],
    "pending_line_validation": [
        (10, 1, [], False),
        (11, 1, [], False),
        (12, 1, [], False),
        (20, 2, [], False),
        (21, 2, [], False),
        (22, 1, [], False),
        (30, 3, [], True),
        (31, 3, ["bad_quantity"], True),
    ],
    "meta_conflicts": [("postmeta", 1, "_order_total", 2, 2, "38", "99", True)],
    "meta_key_profile": [
        ("order_itemmeta", "_line_subtotal", 1, 1, 0, 0, 1, 1, 2),
        ("order_itemmeta", "_line_tax", 9, 9, 0, 0, 9, 4, 4),
        ("order_itemmeta", "_line_total", 9, 9, 0, 1, 8, 4, 2),
        ("order_itemmeta", "_product_id", 9, 9, 0, 0, 9, 3, 3),
        ("order_itemmeta", "_qty", 9, 9, 0, 0, 8, 5, 3),
        ("order_itemmeta", "_variation_id", 9, 9, 0, 0, 9, 1, 1),
        ("order_itemmeta", "cost", 2, 2, 0, 0, 2, 2, 1),
        ("postmeta", "_billing_email", 5, 5, 0, 1, 0, 5, 6),
        ("postmeta", "_billing_phone", 5, 5, 1, 0, 2, 4, 10),
        ("postmeta", "_customer_user", 5, 5, 0, 0, 5, 3, 1),
        ("postmeta", "_order_currency", 5, 5, 0, 0, 0, 1, 3),
        ("postmeta", "_order_tax", 5, 5, 1, 0, 4, 2, 1),
        ("postmeta", "_order_total", 6, 5, 0, 0, 5, 6, 7),
        ("postmeta", "_refund_amount", 3, 3, 0, 0, 2, 3, 4),
        ("postmeta", "_shipping_address_1", 5, 5, 1, 0, 0, 4, 9),
        ("postmeta", "_shipping_city", 5, 5, 0, 0, 0, 1, 4),
        ("postmeta", "_shipping_country", 5, 5, 0, 0, 0, 1, 2),
        ("postmeta", "_shipping_postcode", 5, 5, 0, 0, 5, 1, 3),
        ("postmeta", "_shipping_state", 5, 5, 1, 0, 0, 4, 3),
        ("postmeta", "_sku", 3, 3, 0, 0, 0, 3, 7),
        ("postmeta", "_wc_moneris_card_type", 5, 5, 2, 0, 0, 3, 4),
        ("usermeta", "wpxa_capabilities", 2, 2, 0, 0, 0, 2, len(WHOLESALE_ROLE)),
    ],
    "order_total_reconciliation": [
        (1, 38, 3, 30, 5, 0, "ok"),
        (2, 38, 3, 30, 0, 5, "mismatch"),
        (3, None, None, 30, 0, None, "unreadable"),
        (4, Decimal("10.01"), 0, 10, 0, Decimal("0.01"), "ok"),
        (5, Decimal("0.0001"), 0, 0, 0, Decimal("0.0001"), "ok"),
    ],
    # Both shipping lines of order 1 are exported with the last line's cost of 3.
    "feed_reconciliation": [
        ("WUS-1", 30, 36, 3, 38, -1, False),
        ("WUS-2", 30, 30, 3, 38, 5, False),
        ("WUS-3", 30, 30, 3, None, None, False),
    ],
    "misstated_shipping": [(1, 2, 5, 6)],
    "interleaved_orders": [(1, 1, 1, 1)],
    "sku_collisions": [("A-1", ["A-1", "A:1-reg"], 2)],
    "double_submitted_orders": [(2, 1, 600, 38)],
    "ship_address_variants": [("us", "100", "1elmst", "1elmstr", 1, 2, 1)],
    "export_backlog_aging": [
        (COMPLETED, "regular", "91+", 2, 1, THIRD),
        (PENDING, "regular", "8-30", 1, 1, FIFTH),
        (PROCESSING, "regular", "91+", 4, 2, FIRST),
        (PROCESSING, "shipping", "91+", 2, 1, FIRST),
    ],
    "warehouse_pick_totals": [
        ("A-1", 3, 3, 6, 0),
        ("B", 3, 3, 3.5, 0),
        ("COL-4000", 2, 2, 2, 0),
        ("Retail Shipper", 2, 2, 2, 0),
    ],
    "card_settlement_daily": [
        ("2024-01-10", "USD", "Visa", 2, 0, 76, 6, 0),
        ("2024-01-17", "USD", "Other", 1, 1, 0, 0, 0),
    ],
    "tax_by_jurisdiction": [
        (JAN, "US", "NY", "", "USD", 2, 1, 38, 3),
        (JAN, "US", "NY", "STATE", "USD", 1, 0, 38, 3),
        (MAR, "US", "VT", "", "USD", 1, 0, Decimal("10.01"), 0),
    ],
    "affiliate_commissions": [(2, JAN, "USD", 2, 4, 76, 1)],
    "coupon_usage": [("save", "USD", 2, 1, 4, 76)],
    "revenue_rollup": [
        ("USD", "2024-01", "ALL", "ALL", 8, 3, 95, 9),
        ("USD", "2024-01", "retail", "ALL", 6, 2, 65, 6),
        ("USD", "2024-01", "retail", "regular", 4, 2, 60, 6),
        ("USD", "2024-01", "retail", "shipping", 2, 1, 5, 0),
        ("USD", "2024-01", "wholesale", "ALL", 2, 1, 30, 3),
        ("USD", "2024-01", "wholesale", "regular", 2, 1, 30, 3),
        ("USD", "2024-03", "ALL", "ALL", 1, 1, 10, 0),
        ("USD", "2024-03", "retail", "ALL", 1, 1, 10, 0),
        ("USD", "2024-03", "retail", "regular", 1, 1, 10, 0),
        ("USD", "ALL", "ALL", "ALL", 9, 4, 105, 9),
    ],
    # January 10 falls just outside the 7-day rolling window ending on January 17.
    "sku_rolling_demand": [
        ("A-1", FIRST.date(), 4, 4, 4),
        ("A-1", THIRD.date(), 2, 2, 6),
        ("A-1", FOURTH.date(), 1, 1, 1),
        ("B", FIRST.date(), 2, 2, 2),
        ("B", THIRD.date(), 1.5, 1.5, 3.5),
    ],
    "top_skus_by_state": [
        ("US", "NY", 1, "A-1", 6, 3),
        ("US", "NY", 2, "B", 3.5, 3),
        ("US", "VT", 1, "A-1", 1, 1),
    ],
    "customer_cohorts": [
        ("retail", JAN, 0, 1, 1, 1, 1),
        ("retail", JAN, 2, 1, 1, 1, 1),
        ("wholesale", JAN, 0, 1, 1, 1, 1),
    ],
    # Account, email and phone each link one order to order 1's group. All-zero phones are ignored.
    "buyer_identity_groups": [(1, 1, 4), (2, 1, 4), (3, 3, 1), (4, 1, 4), (5, 1, 4)],
    "frequent_sku_kits": [(["A-1", "B"], 2, 3, 0.75)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = make_example_shop().write(tmp_path_factory.mktemp("traced"))

    def run_job(job):
        return collect_sorted_tuples(discover_jobs()[job](spark, source))

    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXPECTED[job]
