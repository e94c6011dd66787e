"""Tests that sketch-based reports stay within tolerance of the exact results."""

import pytest

from orderloom.reports import jobs
from orderloom.reports.accounts import ORDER_VALUE_QUANTILES
from orderloom.reports.backlog import DELAY_QUANTILES
from tests.compare import run_spec

pytestmark = pytest.mark.parametrize("source", ["sf0.1", "odd", "empty"], indirect=True)


@pytest.fixture
def source(request, sources):
    return sources[request.param]


def pair_with_exact_rows(estimates, exact_rows, *keys):
    """Pair estimated and exact rows by key, asserting that both sides have the same keys."""
    exact_by_key = {tuple(row[key] for key in keys): row for row in exact_rows}
    estimated_rows = estimates.collect()
    assert sorted(tuple(row[key] for key in keys) for row in estimated_rows) == sorted(
        exact_by_key
    )
    return [
        (row, exact_by_key[tuple(row[key] for key in keys)]) for row in estimated_rows
    ]


def assert_quantiles(row, values, quantiles):
    assert row.order_count == len(values)
    for name, probability in quantiles.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= row[name] for value in values) >= (
            probability - 0.01
        ) * len(values)
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)


def test_distinct_buyers(spark, source):
    estimates = jobs.approx_distinct_buyers(spark, source)
    for row, exact in pair_with_exact_rows(
        estimates, run_spec(source, "exact_buyer_counts"), "channel", "period"
    ):
        assert row.order_count == exact["order_count"]
        assert row.buyers == pytest.approx(exact["buyers"], rel=0.05, abs=2)


def test_order_value_quantiles(spark, source):
    estimates = jobs.approx_order_value_quantiles(spark, source)
    keys = ("order_month", "channel", "currency_code")
    for row, exact in pair_with_exact_rows(
        estimates, run_spec(source, "order_totals_by_month"), *keys
    ):
        assert (row.min_total, row.max_total) == (
            min(exact["totals"]),
            max(exact["totals"]),
        )
        assert_quantiles(row, exact["totals"], ORDER_VALUE_QUANTILES)


def test_export_delays(spark, source):
    estimates = jobs.approx_export_delay(spark, source)
    keys = ("order_month", "order_type")
    for row, exact in pair_with_exact_rows(
        estimates, run_spec(source, "export_delays_by_month"), *keys
    ):
        assert row.max_seconds == max(exact["delays"])
        assert_quantiles(row, exact["delays"], DELAY_QUANTILES)


def test_heavy_hitters(spark, source):
    reported = {
        row[:2]: row for row in jobs.approx_heavy_hitters(spark, source).collect()
    }
    for exact in run_spec(source, "exact_value_counts"):
        row = reported.pop((exact["kind"], exact["item"]), None)
        if row is None:
            assert exact["row_count"] < 0.01 * exact["population"]
        else:
            assert row.population == exact["population"]
            assert exact["row_count"] >= 0.005 * row.population
            assert abs(row.estimate - exact["row_count"]) <= 0.005 * row.population
    assert not reported
