"""Consistency checks between the ledger and the shop's orders and change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.functions.money import coalesce_zero
from orderloom.ledger.state import COUNTERS, has_subscription_state
from orderloom.operators.joins import IdFilter, id_salt, salted_join
from orderloom.plans.excerpts import extract_subset
from orderloom.plans.items import SUBSCRIPTION, detailed_items, typed_items, with_order
from orderloom.plans.lines import invoice_number
from orderloom.plans.orders import order_headers, with_attributes, with_role
from orderloom.plans.pending import is_processed, line_groups
from orderloom.plans.refunds import all_refunds
from orderloom.plans.statuses import recorded_orders
from orderloom.profiles import CANCELLED, REFUNDED, StoreProfile
from orderloom.sources.schemas import LEDGER_KEY
from orderloom.sources.store import Store


def find_ledger_inconsistencies(store: Store, profile: StoreProfile) -> DataFrame:
    """Return each order and line type with inconsistent ledger rows, with one flag per check."""
    is_subscription = F.col("order_type") == SUBSCRIPTION
    total_qty = F.col("processed_qty").cast("bigint") + F.col("remaining_qty")
    counters_valid = (
        has_subscription_state()
        & (F.col("remaining_qty") >= 0)
        & (total_qty == F.col("order_qty"))
    )
    row_flags = {
        "wrong_invoice": F.bool_or(F.col("invoice_no") != invoice_number(profile)),
        "mixed_flags": F.bool_or(is_processed()) & F.bool_or(~is_processed()),
        "stray_counters": F.bool_or(
            ~is_subscription & F.coalesce(*COUNTERS).isNotNull()
        ),
        "bad_counters": F.bool_or(is_subscription & ~counters_valid),
    }
    entries = store.ledger.groupBy(*LEDGER_KEY).agg(
        F.count("*").alias("row_count"),
        *[flag.alias(name) for name, flag in row_flags.items()],
    )
    no_order = F.isnull("status")
    reference_flags = {
        "no_order": no_order,
        "no_lines": no_order | F.isnull("line_count"),
    }
    return (
        entries.join(line_groups(typed_items(store)), LEDGER_KEY, "left")
        .join(order_headers(store), "order_id", "left")
        .withColumns(reference_flags)
        .where(F.greatest(*reference_flags, *row_flags))
        .select(*LEDGER_KEY, "row_count", *reference_flags, *row_flags)
    )


def find_orders_changed_after_export(store: Store) -> DataFrame:
    """Return recorded orders that were later edited, or have been cancelled or refunded."""
    orders = recorded_orders(store, F.max("processed_date"))
    edits = store.order_changes.where(F.isnull("new_status")).distinct()
    late_edits = (
        salted_join(edits, orders, ["order_id"], id_salt("change_id"))
        .where(F.col("changed_at") > F.col("recorded_at"))
        .groupBy("order_id")
        .agg(F.count("*").alias("late_edits"))
    )
    has_changed = (F.col("late_edits") > 0) | (F.col("refunds") > 0)
    return (
        orders.join(late_edits, "order_id", "left")
        .join(_aggregate_refunds(store), "order_id", "left")
        .where(has_changed | F.col("status").isin(CANCELLED, REFUNDED))
        .withColumn("refunded", coalesce_zero("refunded"))
        .fillna(0, ["late_edits", "refunds"])
    )


def find_lines_changed_after_export(store: Store) -> DataFrame:
    """Return the current lines of orders changed after export, with SKUs and customer role.

    These orders are few and can be of any age, so only their rows, products and users are
    aggregated.
    """
    changed_orders = find_orders_changed_after_export(store).select(
        "order_id", "status"
    )
    orders, id_filter = IdFilter.stored(changed_orders, "order_id")
    subset = extract_subset(store, id_filter, stage)
    orders = with_role(with_attributes(orders, subset, ["customer_id"]), subset)
    return with_order(detailed_items(subset, "qty"), orders, subset).select(
        *("order_item_id", "order_id", "status", "order_type"),
        *("sku", "variation_sku", "qty", "user_role"),
    )


def _aggregate_refunds(store: Store) -> DataFrame:
    by_order = all_refunds(store).groupBy("order_id")
    return by_order.agg(
        F.count("*").alias("refunds"), F.sum("refunded").alias("refunded")
    )
