"""Jobs that record exports, update subscription counters and maintain the ledger.

Jobs that modify the ledger use the store's ledger in the ``output`` archive; read-only jobs use the
one in ``archive``. Both fall back to the shop's source ledger if the archive has none yet.
"""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.scratch import materialize, measured, resolve_output_dir
from orderloom.defaults import RUN_TIME
from orderloom.ledger import recording, subscriptions
from orderloom.ledger.state import LEDGER_COLUMNS, StoredLedger, compact_ledger
from orderloom.plans.pending import MIN_LINES, pending_lines, with_stored_skus
from orderloom.profiles import US, StoreProfile
from orderloom.sources.archive import Archive, read_current_store, format_run_timestamp
from orderloom.sources.store import Store, read_store
from orderloom.sources.versioned import publish_table


def subscription_counters(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Initialize or advance each order's subscription counters from its paid pending lines."""
    store = read_current_store(spark, source, archive, profile)
    lines = recording.filter_recordable_lines(pending_lines(store), profile)
    instalments = materialize(subscriptions.build_line_instalments(lines, store))
    return subscriptions.compute_updated_counters(instalments, store.ledger)


def subscription_advance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply shipments not yet counted in the ledger and publish the subscription counters."""
    store = read_current_store(spark, source, output)
    counters = subscriptions.advance_subscriptions(
        store.ledger, store.subscription_shipments
    )
    return publish_table(
        counters, resolve_output_dir(spark, output) / "subscription_counters"
    )


def subscription_schedule(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """List the outstanding instalments of active subscriptions, with their due dates."""
    store = read_current_store(spark, source, archive, profile)
    return subscriptions.build_instalment_schedule(store, run_time.date())


def subscription_reopen_due(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Mark overdue subscriptions as pending so that the next export ships their instalment."""
    store = read_store(spark, source)
    label = f"reopened-{uuid4().hex}"
    return subscriptions.reopen_due_subscriptions(
        store, _open_ledger(store, output, profile), run_time.date(), label
    )


def ledger_commit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Record the pending lines as an export would, without writing feeds, and return the ledger."""
    store = read_store(spark, source)
    ledger = _open_ledger(store, output, profile)
    label = f"recorded-{format_run_timestamp(run_time)}"
    if not ledger.table.has(label):
        store = with_stored_skus(store.replace(ledger=ledger.current()))
        pending = pending_lines(store).drop("order_date", "payment_flag")
        materialize_and_count = partial(measured, pending, F.count("*"))
        (lines, (line_count,)), _ = run_in_parallel(
            spark, materialize_and_count, store.check
        )
        if line_count >= MIN_LINES:
            lines = recording.filter_recordable_lines(lines, profile)
            instalments = materialize(
                subscriptions.build_line_instalments(lines, store)
            )
            changes = recording.compute_ledger_changes(
                lines, instalments, store.ledger, profile, run_time
            )
            recording.commit_changes(ledger, materialize(changes), label)
    return ledger.current()


def ledger_compact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Compact the ledger to one row per order and line type, preserving which lines are pending."""
    ledger = _open_ledger(read_store(spark, source), output, profile)
    version = len(ledger.table.versions)
    compacted = materialize(compact_ledger(ledger.current()))
    ledger.table.replace(
        compacted.select(*LEDGER_COLUMNS), "compacted", version=version
    )
    return compacted


def _open_ledger(
    store: Store, output: str | None, profile: StoreProfile
) -> StoredLedger:
    return StoredLedger(
        Archive(resolve_output_dir(store.spark, output), profile), store
    )
