"""Compute subscription counters from order lines or shipments, and list outstanding instalments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import to_calendar_date, calendar_months_between
from orderloom.functions.skus import parse_subscription_terms
from orderloom.functions.text import as_id
from orderloom.ledger.instalments import apply_instalments
from orderloom.ledger.state import (
    COUNTERS,
    LEDGER_COLUMNS,
    StoredLedger,
    get_subscription_states,
)
from orderloom.operators.joins import lookup_dimension, splittable_join
from orderloom.plans.catalogue import subscription_terms
from orderloom.plans.items import SUBSCRIPTION
from orderloom.plans.orders import is_paid, order_headers
from orderloom.plans.pending import is_processed
from orderloom.sources.schemas import LEDGER_KEY
from orderloom.sources.store import Store

INSERT = "insert"
UPDATE = "update"
SHIPPING_ORDER = ["shipped_at", "shipment_id"]

# Maximum number of instalments per array when generating an order's schedule.
_SCHEDULE_STEP = 10_000


def build_line_instalments(lines: DataFrame, store: Store) -> DataFrame:
    """Select the subscription lines and join them to their terms.

    Each line is one instalment, regardless of quantity. Terms are null if its variation has no SKU.
    """
    terms = subscription_terms(store).select("post_id", "months", "bonus")
    lines = lines.where(F.col("order_type") == SUBSCRIPTION)
    lines = lookup_dimension(
        lines, as_id("variation_id"), terms, "post_id", spread_by="order_item_id"
    )
    return lines.select("order_id", "order_item_id", "months", "bonus")


def compute_updated_counters(
    instalments: DataFrame,
    ledger: DataFrame,
    order_by: Sequence[str] = ("order_item_id",),
) -> DataFrame:
    """Apply materialized instalments and return each order's counters and ledger ``action``.

    Instalments without terms leave the counters unchanged (null for an order with no state).
    """
    counters = apply_instalments(instalments, get_subscription_states(ledger), order_by)
    action = F.when(F.col("is_new"), INSERT).otherwise(UPDATE)
    return counters.select("order_id", action.alias("action"), *COUNTERS)


def get_shipments_with_terms(shipments: DataFrame) -> DataFrame:
    """Return the distinct shipments that have a SKU, with the terms parsed from it."""
    with_sku = shipments.where(F.col("variation_sku") != "")
    return (
        with_sku.withColumns(parse_subscription_terms("variation_sku"))
        .drop("variation_sku")
        .distinct()
    )


def counters_from_shipments(shipments: DataFrame, states: DataFrame) -> DataFrame:
    """Apply shipments in shipping order and return the counters of the affected orders."""
    counters = apply_instalments(materialize(shipments), states, SHIPPING_ORDER)
    return counters.select("order_id", *COUNTERS, F.col("applied").alias("shipments"))


def advance_subscriptions(ledger: DataFrame, shipments: DataFrame) -> DataFrame:
    """Apply shipments and return the counters of every order that has state or shipments."""
    states = get_subscription_states(ledger).select("order_id", *COUNTERS)
    updated = counters_from_shipments(get_shipments_with_terms(shipments), states)
    merged = updated.alias("new").join(states.alias("old"), "order_id", "full")
    return merged.select(
        "order_id",
        *[F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in COUNTERS],
        F.coalesce("shipments", F.lit(0)).alias("shipments"),
    )


def build_instalment_schedule(store: Store, today: date) -> DataFrame:
    """Return one row per outstanding instalment. The nth is due n - 1 months after the start."""
    last_instalment = F.col("processed_qty") + F.col("remaining_qty")
    step_starts = F.sequence(
        F.col("processed_qty") + 1, last_instalment, F.lit(_SCHEDULE_STEP)
    )
    step_end = F.col("step") + F.least(
        last_instalment - F.col("step"), F.lit(_SCHEDULE_STEP - 1)
    )
    schedule = _get_active_subscriptions(store).withColumn(
        "step", F.explode(step_starts)
    )
    schedule = schedule.repartition("order_id", "step")
    schedule = schedule.withColumn(
        "instalment_no", F.explode(F.sequence("step", step_end))
    )
    due_date = F.add_months("start", F.col("instalment_no") - 1)
    return schedule.select(
        "order_id",
        "instalment_no",
        due_date.alias("due_date"),
        (due_date < today).alias("overdue"),
    )


def find_overdue_subscriptions(store: Store, today: date) -> DataFrame:
    """Return each order's first overdue instalment and overdue count, without exploding rows."""
    age_months = calendar_months_between("start", F.lit(today))
    due_count = age_months.cast("bigint") + (
        F.add_months("start", age_months) < today
    ).cast("int")
    overdue_count = F.least(due_count - F.col("processed_qty"), "remaining_qty")
    return (
        _get_active_subscriptions(store)
        .where(overdue_count > 0)
        .select(
            "order_id",
            (F.col("processed_qty") + 1).alias("instalment_no"),
            F.add_months("start", F.col("processed_qty")).alias("due_date"),
            overdue_count.alias("instalments_overdue"),
        )
    )


def with_sent_flags(ledger: DataFrame, keys: DataFrame, sent: bool) -> DataFrame:
    """Mark ledger rows matching the given order and line type keys as sent or pending."""
    target_keys = keys.select(*LEDGER_KEY).distinct().withColumn("chosen", F.lit(True))
    needs_update = F.col("chosen") & (is_processed() != sent)
    flag = F.when(needs_update, int(sent)).otherwise(F.col("processed"))
    joined = splittable_join(ledger, target_keys, LEDGER_KEY, "left")
    return joined.withColumn("processed", flag).select(*LEDGER_COLUMNS)


def set_flags(ledger: StoredLedger, orders: DataFrame, sent: bool, label: str) -> None:
    """Mark the subscriptions of the materialized ``orders`` as sent or pending, and commit."""
    keys = orders.select("order_id", F.lit(SUBSCRIPTION).alias("order_type"))
    is_candidate = (
        (F.col("order_type") == SUBSCRIPTION) & (is_processed() != sent)
    ).eqNullSafe(True)

    def update_flags(df: DataFrame) -> DataFrame:
        return with_sent_flags(df.where(is_candidate), keys, sent).unionByName(
            df.where(~is_candidate)
        )

    ledger.commit(update_flags, keys, label)


def reopen_due_subscriptions(
    store: Store, ledger: StoredLedger, today: date, label: str
) -> DataFrame:
    """Reset overdue subscriptions to pending, commit the change and return them."""
    store = store.replace(ledger=ledger.current())
    overdue = materialize(find_overdue_subscriptions(store, today))
    store.check()
    set_flags(ledger, overdue, False, label)
    subscription_rows = store.ledger.where(F.col("order_type") == SUBSCRIPTION)
    reset_counts = subscription_rows.groupBy("order_id").agg(
        F.count_if(is_processed()).alias("rows_reset")
    )
    return overdue.join(reset_counts, "order_id")


def _get_active_subscriptions(store: Store) -> DataFrame:
    states = get_subscription_states(store.ledger).where(F.col("remaining_qty") > 0)
    paid_orders = order_headers(store).where(is_paid()).select("order_id")
    return states.join(paid_orders, "order_id").withColumn(
        "start", to_calendar_date("processed_date")
    )
