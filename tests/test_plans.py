"""Test the physical plans produced when no table is small enough to broadcast."""

import re

import pytest

from orderloom.cli import discover_jobs
from orderloom.operators import joins
from orderloom.plans import jobs
from orderloom.plans.lines import order_lines
from orderloom.plans.pending import whole_orders
from orderloom.profiles import US
from orderloom.sources.store import read_store
from tests.compare import assert_same_rows, run_spec, records

pytestmark = pytest.mark.usefixtures("many_partitions")

# Jobs that return a single lazy plan covering all of their work, or its most expensive part.
LAZY_JOBS = [
    *("order_attributes", "order_parties", "order_extras", "item_rows", "priced_lines"),
    *(
        "pending_lines",
        "order_lines_us",
        "adjacent_row_flags",
        "ledger_audit",
        "meta_conflicts",
    ),
    *(
        "orders_recorded_unpaid",
        "orders_changed_after_export",
        "double_submitted_orders",
    ),
    *(
        "ship_address_variants",
        "revenue_rollup",
        "top_skus_by_state",
        "warehouse_pick_totals",
    ),
]


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sources, capsys, job
):
    plan = get_query_plan(discover_jobs()[job](spark, sources["small"]), capsys)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_order_attributes_use_one_scan_and_shuffle_per_table(spark, sources, capsys):
    plan = get_query_plan(jobs.order_attributes(spark, sources["small"]), capsys)
    assert plan.count("FileScan") == plan.count("Exchange") == 2
    assert "PushedFilters: [In(meta_key" in plan


def test_role_lookup_does_not_shuffle_address_columns(spark, sources, capsys):
    store = read_store(spark, sources["small"])
    order_lines(store, US, whole_orders(store), ["ship_city", "user_role"]).explain(
        "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("ship_city" in columns for columns in shuffle_inputs) == 1


def test_order_lines_plan_has_no_window(spark, sources, capsys):
    assert "Window" not in get_query_plan(
        jobs.order_lines_us(spark, sources["small"]), capsys
    )


@pytest.mark.parametrize("limit", [2, 200])
def test_order_lines_match_spec_when_ids_exceed_broadcast_limit(
    spark, sources, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    lines = jobs.order_lines_us(spark, sources["odd"])
    assert_same_rows(records(lines), run_spec(sources["odd"], "order_lines_us"))
