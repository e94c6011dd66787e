"""Monthly subscription renewals: reopen due subscriptions, export them, and close them again."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.export.run import (
    read_ledger_changes,
    recover_uncommitted_run,
    read_instalments,
    run_export,
)
from orderloom.ledger.recording import UPDATED_COUNTERS
from orderloom.ledger.state import StoredLedger, get_subscription_states
from orderloom.ledger.subscriptions import UPDATE, reopen_due_subscriptions, set_flags
from orderloom.plans.items import SUBSCRIPTION
from orderloom.plans.pending import is_processed
from orderloom.sources.archive import Archive, format_run_timestamp
from orderloom.sources.store import Store


def close_shipped_subscriptions(
    archive: Archive, ledger: StoredLedger, run: str
) -> DataFrame:
    """Mark reopened subscriptions shipped by a run as sent, so they are skipped until next due.

    Returns ``rows_closed`` and the counters for each affected order. Idempotent: closing the same
    run again is a no-op, even if its subscriptions have since been reopened. Nothing is closed if
    the run published nothing or was recalled.
    """
    recover_uncommitted_run(archive, ledger)
    label = f"closed-{run}"
    is_active = archive.has_run(run) and not archive.is_recalled(run)
    changes = read_ledger_changes(archive, *[run] * is_active)
    shipped_orders = changes.where(F.col("action") == UPDATE).select("order_id")
    if is_active and not ledger.table.has(label):
        set_flags(ledger, shipped_orders, True, label)
    ledger_df = ledger.after(label) if is_active else ledger.current()
    counts = (
        _filter_subscription_rows(ledger_df)
        .groupBy("order_id")
        .agg(F.count("*").alias("rows_closed"))
    )
    states = get_subscription_states(ledger_df).select("order_id", *UPDATED_COUNTERS)
    return shipped_orders.join(counts, "order_id").join(states, "order_id")


def run_renewal_cycle(archive: Archive, store: Store, run_time: datetime) -> DataFrame:
    """Run one renewal cycle and return the shipped subscription orders with their counters.

    Each order ships once per cycle, regardless of how many instalments are overdue. Every step
    commits under the run name, so an interrupted cycle resumes where it stopped and a completed
    cycle only returns its results.
    """
    ledger = StoredLedger(archive, store)
    run = format_run_timestamp(run_time)
    reopened_label = f"reopened-{run}"
    renewed_label = f"renewed-{run}"
    if not ledger.table.has(renewed_label):
        recover_uncommitted_run(archive, ledger)
        if not ledger.table.has(reopened_label):
            reopen_due_subscriptions(store, ledger, run_time.date(), reopened_label)
        run_export(archive.profile, store, archive.output.path, run_time)
        close_shipped_subscriptions(archive, ledger, run)
        ledger.commit(lambda df: df, ledger.current().limit(0), renewed_label)

    def get_sent_flags(ledger_df: DataFrame, flag_name: str) -> DataFrame:
        by_order = _filter_subscription_rows(ledger_df).groupBy("order_id")
        return by_order.agg(F.bool_or(is_processed()).alias(flag_name))

    instalments = read_instalments(archive, *[run] * archive.has_run(run))
    return (
        instalments.groupBy("order_id")
        .agg(F.count("*").alias("subscription_lines"))
        .join(
            get_sent_flags(ledger.before(reopened_label), "was_sent"),
            "order_id",
            "left",
        )
        .join(
            get_sent_flags(ledger.after(reopened_label), "stayed_sent"),
            "order_id",
            "left",
        )
        .join(get_subscription_states(ledger.after(renewed_label)), "order_id", "left")
        .select(
            *(F.lit(run_time.date()).alias("run_date"), "order_id"),
            F.coalesce(F.col("was_sent") & ~F.col("stayed_sent"), F.lit(False)).alias(
                "reopened"
            ),
            *("subscription_lines", *UPDATED_COUNTERS),
        )
    )


def _filter_subscription_rows(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.where(F.col("order_type") == SUBSCRIPTION)
