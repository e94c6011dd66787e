"""Record exported lines in the ledger."""

from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.ledger.state import LEDGER_COLUMNS, StoredLedger, has_subscription_state
from orderloom.ledger.subscriptions import INSERT, UPDATE, compute_updated_counters
from orderloom.plans.items import SUBSCRIPTION
from orderloom.plans.lines import invoice_number
from orderloom.plans.orders import with_status
from orderloom.profiles import StoreProfile
from orderloom.sources.schemas import LEDGER_KEY

# Counters overwritten by an update. The processed flag and order_qty are left unchanged.
UPDATED_COUNTERS = ("processed_qty", "remaining_qty")


class LedgerScope(StrEnum):
    """Which lines a run records in the ledger.

    ``EXPORTED`` records lines exported to any feed, deduplicated by order and line type. ``ALL``
    is the legacy behaviour. It writes one row per line regardless of status, so an order first
    seen unpaid never ships. It also skips subscriptions without terms, so they ship on every run.
    """

    EXPORTED = "exported"
    ALL = "all"


def filter_recordable_lines(
    lines: DataFrame, profile: StoreProfile, scope: LedgerScope = LedgerScope.EXPORTED
) -> DataFrame:
    """Return the lines to record. Order id 0 is a sentinel for no order and is always excluded."""
    lines = lines.where(F.col("order_id") != 0)
    if scope == LedgerScope.EXPORTED:
        return with_status(lines, profile.exported_statuses)
    if profile.legacy_records_subscriptions:
        return lines
    return lines.where(F.col("order_type") != SUBSCRIPTION)


def compute_ledger_changes(
    lines: DataFrame,
    instalments: DataFrame,
    ledger: DataFrame,
    profile: StoreProfile,
    run_time: datetime,
    scope: LedgerScope = LedgerScope.EXPORTED,
) -> DataFrame:
    """Compute ledger inserts and updates from recordable lines and their materialized instalments.

    The result has the ledger columns plus an ``action`` column.
    """
    non_subscription_keys = lines.where(F.col("order_type") != SUBSCRIPTION).select(
        *LEDGER_KEY
    )
    counters = compute_updated_counters(instalments, ledger)
    if scope == LedgerScope.ALL:
        counters = _filter_legacy_counters(counters, ledger)
    else:
        non_subscription_keys = non_subscription_keys.distinct()
    changes = counters.withColumn("order_type", F.lit(SUBSCRIPTION)).unionByName(
        non_subscription_keys.withColumn("action", F.lit(INSERT)),
        allowMissingColumns=True,
    )
    audit_columns = {
        "invoice_no": invoice_number(profile),
        "processed": F.lit(1),
        "processed_date": timestamp_ntz_lit(run_time),
    }
    return changes.withColumns(audit_columns).select(*LEDGER_COLUMNS, "action")


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the ledger, updating every matching row that has subscription state."""
    updates = changes.where(F.col("action") == UPDATE).select(
        "order_id", F.struct(*UPDATED_COUNTERS).alias("new")
    )
    updated = ledger.where(has_subscription_state()).join(updates, "order_id", "left")
    updated = updated.withColumns(
        {c: F.coalesce(f"new.{c}", c) for c in UPDATED_COUNTERS}
    )
    inserts = changes.where(F.col("action") == INSERT)
    return (
        ledger.where(~has_subscription_state())
        .select(*LEDGER_COLUMNS)
        .unionByName(updated.drop("new"))
        .unionByName(inserts.drop("action"))
    )


def commit_changes(ledger: StoredLedger, changes: DataFrame, label: str) -> None:
    """Commit materialized changes as one version so that inserts and updates apply atomically."""
    ledger.commit(lambda df: apply_changes(df, changes), changes, label)


def _filter_legacy_counters(counters: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep an insert only if it has counters and the order has no existing subscription row."""
    existing_orders = (
        ledger.where(F.col("order_type") == SUBSCRIPTION).select("order_id").distinct()
    )
    joined = counters.join(
        existing_orders.withColumn("known", F.lit(True)), "order_id", "left"
    )
    is_new_subscription = F.col("known").isNull() & F.col("order_qty").isNotNull()
    return joined.where((F.col("action") == UPDATE) | is_new_subscription).drop("known")
