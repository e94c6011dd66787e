"""Reconciliation of amounts in the shop's tables and in the published feeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.locations import Location
from orderloom.functions.money import (
    SUM_TYPE,
    as_number,
    decimal_sum,
    coalesce_zero,
    is_within_rounding_tolerance,
)
from orderloom.plans.extras import with_item_extras
from orderloom.plans.facts import line_measure, typed_orders
from orderloom.plans.items import (
    exportable_items,
    is_shipping_item,
    with_item_attributes,
)
from orderloom.plans.orders import order_headers
from orderloom.profiles import MERCHANT, PAYMENTS, WAREHOUSE, StoreProfile
from orderloom.sources.feed_files import read_feed
from orderloom.sources.store import Store

# For each feed, maps output amount columns to their source fields.
FEED_AMOUNT_COLUMNS = {
    WAREHOUSE: {"warehouse_amount": "amount"},
    MERCHANT: {"merchant_amount": "amount", "merchant_tax": "item_tax"},
    PAYMENTS: {"charged": "order_total"},
}


def reconcile_totals(store: Store) -> DataFrame:
    """Compare each order's stored total with its lines and tax. Fees appear as a difference."""
    items = with_item_attributes(exportable_items(store), store, "line_total", "cost")
    items = items.withColumn("amount", line_measure("amount"))
    subtotals = items.groupBy("order_id").agg(
        F.sum(F.when(~is_shipping_item(), F.col("amount"))).alias("goods_amount"),
        F.sum(F.when(is_shipping_item(), F.col("amount"))).alias("shipping_amount"),
    )
    goods = coalesce_zero("goods_amount")
    shipping = coalesce_zero("shipping_amount")
    difference = (F.col("total") - goods - shipping - coalesce_zero("tax")).cast(
        SUM_TYPE
    )
    verdict = (
        F.when(F.isnull("total"), "unreadable")
        .when(is_within_rounding_tolerance(difference), "ok")
        .otherwise("mismatch")
    )
    orders = typed_orders(store, "total", "tax").join(subtotals, "order_id", "left")
    return orders.select(
        "order_id",
        "total",
        "tax",
        goods.alias("goods_amount"),
        shipping.alias("shipping_amount"),
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def reconcile_shipping(store: Store) -> DataFrame:
    """Return orders whose shipping total in the feeds differs from the stored total.

    Every shipping line in a feed carries the order's last shipping cost.
    """
    items = with_item_attributes(
        exportable_items(store).where(is_shipping_item()), store, "cost"
    )
    stored_totals = items.groupBy("order_id").agg(
        F.count("*").alias("shipping_items"),
        decimal_sum(as_number("cost")).alias("stored_amount"),
    )
    orders = with_item_extras(
        stored_totals.join(order_headers(store), "order_id"), store
    )
    feed_amount = coalesce_zero(as_number("shipping_cost") * F.col("shipping_items"))
    comparison = orders.select(*stored_totals.columns, feed_amount.alias("feed_amount"))
    return comparison.where(F.col("feed_amount") != F.col("stored_amount"))


def reconcile_feeds(feeds_dir: Location, profile: StoreProfile) -> DataFrame:
    """Compare the amounts charged and sold per invoice in a directory of published feeds."""
    feed_dfs = [
        read_feed(feeds_dir, [f"feed={feed}"], profile.layouts[feed]).select(
            "invoice_no",
            *[as_number(field).alias(name) for name, field in fields.items()],
        )
        for feed, fields in FEED_AMOUNT_COLUMNS.items()
    ]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feed_dfs)
    invoices = records.groupBy("invoice_no").agg(
        decimal_sum("warehouse_amount").alias("warehouse_amount"),
        decimal_sum("merchant_amount").alias("merchant_amount"),
        decimal_sum("merchant_tax").alias("merchant_tax"),
        F.max("charged").alias("charged"),
    )
    difference = F.col("charged") - F.col("merchant_amount") - F.col("merchant_tax")
    return invoices.withColumns(
        {
            "difference": difference.cast(SUM_TYPE),
            "balanced": is_within_rounding_tolerance(difference),
        }
    )
