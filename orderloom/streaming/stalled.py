"""Streaming detection of orders that have been in processing status for too long."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import SECONDS_PER_DAY, seconds_between
from orderloom.operators.joins import IdFilter, id_salt, salted_join
from orderloom.plans.statuses import CHANGE_ORDER, status_changes
from orderloom.profiles import PROCESSING
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.batches import for_each_batch

STALL_THRESHOLD = timedelta(days=7)


def get_stalled_table(folder: Location) -> VersionedTable:
    """Return the output table of ``track_stalled_orders`` in ``folder``."""
    return VersionedTable(folder / "stalled")


def track_stalled_orders(
    changes: DataFrame, folder: Location, threshold: timedelta = STALL_THRESHOLD
) -> DataStreamWriter:
    """Maintain a table of orders in processing status for longer than ``threshold``.

    Age is measured against the maximum event time seen, so an order can stall without new events
    of its own. Only each order's trailing changes are stored, and a batch reads and rewrites them
    only for its own orders. The output comes from a separate table of orders now in processing.
    """
    event_time_table = VersionedTable(folder / "clock")
    trailing_table = VersionedTable(folder / "tails", ["order_id"], "order_id")
    processing_table = VersionedTable(folder / "in_processing")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        times = batch_df.select("changed_at")
        times = (
            times.union(event_time_table.read()) if event_time_table.exists() else times
        )
        event_time_table.replace(
            times.agg(F.max("changed_at").alias("changed_at")), label
        )

        history = status_changes(batch_df)
        _, order_filter = IdFilter.stored(
            history.select("order_id").distinct(), "order_id"
        )
        if trailing_table.exists():
            history = history.unionByName(
                order_filter.with_gaps().rows_of(trailing_table.read(), "order_id")
            )
        trailing_changes = materialize(
            _get_trailing_changes(materialize(history.distinct()))
        )
        trailing_table.update(
            trailing_changes.repartitionByRange("order_id", "change_id"), label
        )

        processing_orders = _get_processing_start_times(trailing_changes)
        if processing_table.exists():
            processing_orders = processing_orders.union(
                order_filter.rows_without(processing_table.read(), "order_id")
            )
        processing_table.replace(processing_orders, label)
        stalled = _filter_stalled_orders(
            processing_table.read(), event_time_table.read().scalar(), threshold
        )
        get_stalled_table(folder).replace(stalled, label)

    return for_each_batch(changes, process_batch, folder)


def _get_trailing_changes(changes: DataFrame) -> DataFrame:
    """Return each order's last change to a non-processing status and all later changes.

    Late data cannot make earlier changes relevant again, but may fall between any two of these.
    """
    sort_key = F.struct(*CHANGE_ORDER)
    non_processing = changes.where(F.col("new_status") != PROCESSING)
    cutoffs = non_processing.groupBy("order_id").agg(
        F.max(sort_key).alias("last_break")
    )
    joined = salted_join(changes, cutoffs, ["order_id"], id_salt("change_id"), "left")
    return joined.where(
        F.isnull("last_break") | (sort_key >= F.col("last_break"))
    ).drop("last_break")


def _get_processing_start_times(trailing_changes: DataFrame) -> DataFrame:
    processing = trailing_changes.where(F.col("new_status") == PROCESSING)
    return processing.groupBy("order_id").agg(
        F.min("changed_at").alias("processing_since")
    )


def _filter_stalled_orders(
    orders: DataFrame, as_of: Column, threshold: timedelta
) -> DataFrame:
    orders = orders.withColumn("waited", seconds_between("processing_since", as_of))
    days = F.floor(F.col("waited") / SECONDS_PER_DAY).cast("int")
    return orders.where(F.col("waited") > threshold.total_seconds()).select(
        "order_id", "processing_since", days.alias("days_waiting")
    )
