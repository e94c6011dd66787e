"""Compute subscription counters from a shipment stream with late and duplicate events.

A late shipment changes the effect of later ones, so the counters alone are insufficient state.
Ordering matters only until an order's count passes its longest term; each shipment after that just
advances one instalment. The state per order is therefore its earliest shipments, up to that point,
plus its total shipment count. Each batch merges its rows into that prefix and aggregates only the
prefix, so the cost per order scales with its new rows and its term, not its full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import measured
from orderloom.ledger.state import get_subscription_states
from orderloom.ledger.subscriptions import (
    SHIPPING_ORDER,
    get_shipments_with_terms,
    counters_from_shipments,
)
from orderloom.operators.joins import IdFilter, id_stats, splittable_join
from orderloom.operators.sequences import SlicedWindow
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.batches import for_each_batch


def get_counter_table(folder: Location) -> VersionedTable:
    """Return the output table of ``track_subscriptions`` in ``folder``."""
    return VersionedTable(folder / "counters", ["order_id"])


def track_subscriptions(
    shipments: DataFrame, ledger: DataFrame, folder: Location
) -> DataStreamWriter:
    """Maintain each order's counters by applying its shipments so far in shipping order.

    Initial states are copied from the ledger on the first run. A log of all shipments is used to
    deduplicate and to backfill an order's earliest shipments when its term grows. It is written
    last, so a retried batch identifies the same rows as new. All these tables are sorted, so a
    batch reads only the pages it needs.
    """
    shipment_log = VersionedTable(
        folder / "shipments", lookup="order_id", then_by=["shipment_id"]
    )
    initial_state_table = VersionedTable(folder / "starting_states", lookup="order_id")
    earliest_table = VersionedTable(folder / "heads", ["order_id"], "order_id")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if shipment_log.has(label):
            return
        if not initial_state_table.exists():
            initial_state_table.replace(
                get_subscription_states(ledger).repartitionByRange("order_id"), label
            )
        incoming, shipment_filter = IdFilter.stored(
            get_shipments_with_terms(batch_df), "shipment_id"
        )
        order_predicate = (
            IdFilter.of(incoming, "order_id").with_gaps().may_hold("order_id")
        )
        logged = (
            shipment_log.read().where(order_predicate)
            if shipment_log.exists()
            else incoming.limit(0)
        )
        duplicate_candidates = logged.where(
            shipment_filter.with_gaps().may_hold("shipment_id")
        )
        new_rows, order_filter = IdFilter.stored(
            incoming.join(duplicate_candidates, "shipment_id", "left_anti"), "order_id"
        )
        order_filter, initial_states = (
            order_filter.with_gaps(),
            initial_state_table.read().where(order_predicate),
        )

        def read_earliest() -> DataFrame:
            if earliest_table.exists():
                return order_filter.rows_of(earliest_table.read(), "order_id")
            return new_rows.limit(0).withColumns(
                {"total": F.lit(0), "longest_term": F.lit(0)}
            )

        if not earliest_table.has(label):
            earliest_table.update(
                _merge_earliest_shipments(
                    read_earliest(), new_rows, logged, initial_states
                ),
                label,
            )
        get_counter_table(folder).update(
            _compute_counters(read_earliest(), initial_states), label
        )
        shipment_log.update(
            new_rows.repartitionByRange("order_id", "shipment_id"), label
        )

    return for_each_batch(shipments, process_batch, folder)


def _merge_earliest_shipments(
    existing: DataFrame,
    new_rows: DataFrame,
    logged: DataFrame,
    initial_states: DataFrame,
) -> DataFrame:
    """Return the earliest shipments of orders with new rows, with the order's totals on each."""
    existing_stats = existing.groupBy("order_id", "total", "longest_term").agg(
        F.count("*").alias("kept")
    )
    new_stats = new_rows.groupBy("order_id").agg(
        F.count("*").alias("added"), F.max("months").alias("term")
    )
    longest_term = F.greatest("term", "longest_term")
    row_limit = F.greatest(
        longest_term.cast("bigint") - F.zeroifnull("processed_qty"), F.lit(1)
    )
    totals = new_stats.join(existing_stats, "order_id", "left").join(
        initial_states, "order_id", "left"
    )
    totals = totals.select(
        *("order_id", longest_term.alias("longest_term"), row_limit.alias("reach")),
        (F.zeroifnull("total") + F.col("added")).alias("total"),
        F.expr("term > longest_term AND kept < total").alias("falls_short"),
    )
    backfill_ids = F.when(F.col("falls_short"), F.col("order_id"))
    totals, (max_rows, *backfill_stats) = measured(
        totals, F.max(F.least("reach", "total")), *id_stats(backfill_ids)
    )
    backfill_ids = IdFilter.known(
        totals.where("falls_short"), "order_id", *backfill_stats
    ).with_gaps()

    retained = backfill_ids.rows_without(existing, "order_id").select(*new_rows.columns)
    candidates = new_rows.unionByName(retained).unionByName(
        backfill_ids.rows_of(logged, "order_id")
    )
    ranked = SlicedWindow(["order_id"], SHIPPING_ORDER).first_rows(
        candidates, max_rows or 0, "position"
    )
    earliest = splittable_join(ranked, totals, ["order_id"]).where("position <= reach")
    return earliest.select(*new_rows.columns, "total", "longest_term")


def _compute_counters(earliest: DataFrame, initial_states: DataFrame) -> DataFrame:
    totals = earliest.select("order_id", "total").distinct()
    unapplied_count = F.expr("total - shipments")
    counters = counters_from_shipments(earliest, initial_states).join(
        totals, "order_id"
    )
    return counters.select(
        *("order_id", "order_qty"),
        (F.col("processed_qty") + unapplied_count).cast("int").alias("processed_qty"),
        (F.col("remaining_qty") - unapplied_count).cast("int").alias("remaining_qty"),
        F.col("total").alias("shipments"),
    )
