"""Jobs that replay a shop's stored tables through a streaming query and return its output.

The tables are replayed in several batches. The query stops after each batch and resumes from its
checkpoint for the next.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.cluster.scratch import resolve_output_dir
from orderloom.defaults import RUN_TIME
from orderloom.export.summaries import records_per_order
from orderloom.profiles import US, StoreProfile
from orderloom.sources.archive import Archive
from orderloom.sources.store import read_store
from orderloom.streaming import aggregates
from orderloom.streaming.batches import drain
from orderloom.streaming.export import export_announced_orders, through_replica
from orderloom.streaming.replay import replay_in_batches
from orderloom.streaming.stalled import get_stalled_table, track_stalled_orders
from orderloom.streaming.subscriptions import get_counter_table, track_subscriptions


def stream_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Export each order announced by the change stream once and count its published records."""
    store = read_store(spark, source)
    archive = Archive(resolve_output_dir(spark, output), profile)
    open_store = through_replica(partial(read_store, spark, source), archive)
    for (changes,) in replay_in_batches(
        store, ["order_changes"], archive.folder / "inbox"
    ):
        drain(
            export_announced_orders(
                changes, open_store, archive, clock=lambda: run_time
            )
        )
    return records_per_order(archive, archive.published_runs())


def stream_order_attributes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the wide order table from a stream of attribute rows."""
    store = read_store(spark, source)
    folder = resolve_output_dir(spark, output) / "order_attributes"
    for (postmeta,) in replay_in_batches(store, ["postmeta"], folder / "inbox"):
        drain(aggregates.track_order_attributes(postmeta, lambda: store, folder))
    return aggregates.get_order_table(folder).read()


def stream_status_hourly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count status changes per hour to monitor payments, failures and export load."""
    store = read_store(spark, source)
    folder = resolve_output_dir(spark, output) / "status_hourly"
    for (changes,) in replay_in_batches(store, ["order_changes"], folder / "inbox"):
        drain(aggregates.count_statuses_hourly(changes, folder))
    return aggregates.get_hourly_table(folder).read()


def stream_referral_match(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Emit affiliate referrals once their orders are paid."""
    store = read_store(spark, source)
    folder = resolve_output_dir(spark, output) / "referral_match"
    for referrals, changes in replay_in_batches(
        store, ["referrals", "order_changes"], folder / "inbox"
    ):
        drain(aggregates.match_referrals(referrals, changes, folder))
    return aggregates.get_match_table(folder).read()


def stream_stalled_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the paid orders that have been in processing status for more than a week."""
    store = read_store(spark, source)
    folder = resolve_output_dir(spark, output) / "stalled_orders"
    for (changes,) in replay_in_batches(store, ["order_changes"], folder / "inbox"):
        drain(track_stalled_orders(changes, folder))
    return get_stalled_table(folder).read()


def stream_subscription_advance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Advance the ledger's subscription counters from a stream of shipments."""
    store = read_store(spark, source)
    folder = resolve_output_dir(spark, output) / "subscriptions"
    for (shipments,) in replay_in_batches(
        store, ["subscription_shipments"], folder / "inbox"
    ):
        drain(track_subscriptions(shipments, store.ledger, folder))
    return get_counter_table(folder).read()
