"""Tables maintained by streaming aggregations.

Per-key state has a fixed size and is independent of arrival order. It lives in Spark's state
store, and each micro-batch writes only the keys it changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import hour_of
from orderloom.operators.attributes import pivot_first_values
from orderloom.plans.extras import order_referrals
from orderloom.plans.orders import ORDER_KEYS, is_paid, order_headers
from orderloom.plans.statuses import status_changes
from orderloom.sources.store import Store
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.batches import for_each_batch


def get_order_table(folder: Location) -> VersionedTable:
    """Return the output table of ``track_order_attributes`` in ``folder``."""
    return VersionedTable(folder / "orders", ["order_id"])


def track_order_attributes(
    postmeta: DataFrame, open_store: Callable[[], Store], folder: Location
) -> DataStreamWriter:
    """Upsert one wide row per order as its attribute rows arrive. Each batch reopens the store."""
    attributes = postmeta.withColumnRenamed("post_id", "order_id")

    def upsert(batch_df: DataFrame, label: str) -> None:
        orders = batch_df.join(order_headers(open_store()), "order_id")
        columns = ["order_id", "order_date", "status", *ORDER_KEYS]
        get_order_table(folder).update(orders.select(*columns), label)

    return for_each_batch(
        pivot_first_values(attributes, "order_id", ORDER_KEYS), upsert, folder
    )


def get_hourly_table(folder: Location) -> VersionedTable:
    """Return the output table of ``count_statuses_hourly`` in ``folder``."""
    return VersionedTable(folder / "hourly_statuses", ["hour_start", "new_status"])


def count_statuses_hourly(changes: DataFrame, folder: Location) -> DataStreamWriter:
    """Maintain exact distinct counts of changes and orders per hour and status.

    Streaming does not support distinct aggregations, so each change is exploded into a change ID
    row and an order ID row. These are deduplicated, and each batch adds its new IDs to the counts.
    """
    table = get_hourly_table(folder)
    exploded_ids = status_changes(changes).select(
        hour_of("changed_at").alias("hour_start"),
        "new_status",
        F.posexplode(F.array("change_id", "order_id")).alias("is_order", "id"),
    )

    def upsert_counts(batch_df: DataFrame, label: str) -> None:
        # Consume the batch even if it was already applied, so that Spark commits its state.
        counts = materialize(
            batch_df.groupBy(*table.key).agg(
                F.count_if(F.col("is_order") == 0).alias("changes"),
                F.count_if(F.col("is_order") == 1).alias("order_count"),
            )
        )
        if table.has(label):
            return
        if table.exists():
            counts = (
                table.read()
                .join(counts, list(table.key), "left_semi")
                .unionByName(counts)
            )
        sum_exprs = [F.sum(name).alias(name) for name in ("changes", "order_count")]
        table.update(counts.groupBy(*table.key).agg(*sum_exprs), label)

    return for_each_batch(exploded_ids.dropDuplicates(), upsert_counts, folder)


def get_match_table(folder: Location) -> VersionedTable:
    """Return the output table of ``match_referrals`` in ``folder``."""
    return VersionedTable(folder / "referral_matches", ["order_id"])


def match_referrals(
    referrals: DataFrame, changes: DataFrame, folder: Location
) -> DataStreamWriter:
    """Maintain each paid order's latest referral, whether the referral or payment arrives first.

    Aggregating the union of both streams needs one state row per order. A stream-stream join would
    retain every row indefinitely and pair each of an order's referrals with each of its changes.
    """
    referral = F.struct("referral_id", "affiliate_id", "amount").alias("referral")
    referred_orders = (
        order_referrals(referrals)
        .dropna(subset="order_id")
        .select("order_id", referral)
    )
    payments = changes.where(is_paid("new_status")).select("order_id", "changed_at")
    orders = (
        referred_orders.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("referral").alias("referral"), F.min("changed_at").alias("paid_at"))
    )
    matches = orders.dropna().select("order_id", "referral.*", "paid_at")
    return for_each_batch(matches, get_match_table(folder).update, folder)
