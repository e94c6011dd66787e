"""Financial reports by day, month, jurisdiction, affiliate and coupon, always per currency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import format_day, month_label
from orderloom.functions.money import as_number, decimal_sum
from orderloom.functions.parties import card_brand
from orderloom.operators.quantiles import quantile_summary
from orderloom.plans.extras import order_referrals, with_tax_and_coupon
from orderloom.plans.facts import line_measure, paid_dated_orders, typed_orders
from orderloom.plans.items import PRODUCT_ITEM, typed_items, with_item_attributes
from orderloom.plans.orders import with_status
from orderloom.plans.pending import pending_orders
from orderloom.profiles import StoreProfile
from orderloom.sources.store import Store

# Placeholder for a rolled-up dimension in subtotal rows.
ALL = "ALL"
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def card_settlement(store: Store, profile: StoreProfile) -> DataFrame:
    """Aggregate the orders in the next payments feed by day, currency and card brand."""
    pending_ids = with_status(pending_orders(store), profile.payment_statuses).select(
        "order_id"
    )
    orders = typed_orders(
        store, "currency_code", "card_type", "total", "tax", "shipping"
    )
    return (
        orders.join(pending_ids, "order_id")
        .groupBy(
            format_day("order_date").alias("order_day"),
            "currency_code",
            F.coalesce(card_brand("card_type"), F.lit("Other")).alias("card_brand"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.isnull("total")).alias("unreadable_totals"),
            *_sum_columns("total", "tax", "shipping"),
        )
    )


def tax_collected(store: Store) -> DataFrame:
    """Sum tax by month, destination and tax code. As in the feeds, each order has one tax code."""
    orders = paid_dated_orders(
        store, "ship_country", "ship_state", "currency_code", "total", "tax"
    )
    return (
        with_tax_and_coupon(orders, store)
        .groupBy(
            "order_month", "ship_country", "ship_state", "tax_code", "currency_code"
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.isnull("tax")).alias("unreadable_tax"),
            *_sum_columns("total", "tax"),
        )
    )


def commissions_owed(store: Store) -> DataFrame:
    """Sum commission by affiliate and month, using only the latest referral for each order."""
    latest = F.max(F.struct("referral_id", "affiliate_id", "amount")).alias("latest")
    referrals_by_order = order_referrals(store.referrals).groupBy("order_id")
    latest_referrals = referrals_by_order.agg(
        latest, (F.count("*") - 1).alias("superseded")
    )
    return (
        paid_dated_orders(store, "currency_code", "total")
        .join(latest_referrals, "order_id")
        .groupBy("latest.affiliate_id", "order_month", "currency_code")
        .agg(
            F.count("*").alias("order_count"),
            decimal_sum(as_number("latest.amount")).alias("commission"),
            decimal_sum("total").alias("order_value"),
            F.sum("superseded").alias("superseded"),
        )
    )


def coupon_performance(store: Store) -> DataFrame:
    """Aggregate orders, buyers, discount and revenue by each order's last coupon."""
    items = store.order_items.where(F.col("order_item_type") == PRODUCT_ITEM)
    discounts = (
        with_item_attributes(items, store, "line_subtotal", "line_total")
        .groupBy("order_id")
        .agg(
            F.sum(as_number("line_subtotal") - as_number("line_total")).alias(
                "discount"
            )
        )
    )
    orders = typed_orders(store, "buyer_email", "currency_code", "total").where("paid")
    return (
        with_tax_and_coupon(orders, store)
        .withColumn("coupon_code", F.lower(F.trim("coupon_code")))
        .where(F.col("coupon_code") != "")
        .join(discounts, "order_id", "left")
        .groupBy("coupon_code", "currency_code")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("buyer_email").alias("buyers"),
            *_sum_columns("discount", "total"),
        )
    )


def revenue_with_subtotals(store: Store) -> DataFrame:
    """Roll up paid revenue per currency by month, channel and line type, with subtotals.

    For subtotals, each order is attributed to just one of its line types, making distinct order
    counts additive. The rollup can then run on pre-aggregated rows instead of individual lines.
    """
    items = typed_items(store, "line_total", "line_tax", "cost")
    type_totals = items.groupBy("order_id", "order_type").agg(
        F.count("*").alias("line_count"),
        F.sum(line_measure("amount")).alias("amount"),
        F.sum(line_measure("tax")).alias("tax"),
    )
    orders = typed_orders(store, "channel", "currency_code").where("paid")
    # Each window partition has at most one row per line type.
    first_type = F.min("order_type").over(Window.partitionBy("order_id"))
    type_totals = type_totals.withColumn(
        "stands_for_order", F.col("order_type") == first_type
    )

    dimensions = ["currency_code", "period", "channel", "order_type"]
    pre_aggregated = (
        type_totals.join(
            orders.withColumn("period", month_label("order_date")), "order_id"
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("orders_of_type"),
            F.count_if("stands_for_order").alias("orders"),
            *_sum_columns("amount", "tax"),
        )
    )
    is_grouped_by_type = F.grouping("order_type") == 0
    order_count = F.when(is_grouped_by_type, F.sum("orders_of_type")).otherwise(
        F.sum("orders")
    )
    totals = pre_aggregated.rollup(*dimensions).agg(
        F.sum("line_count").alias("line_count"),
        order_count.alias("order_count"),
        *_sum_columns("amount", "tax"),
    )
    return totals.dropna(subset="currency_code").fillna(ALL, dimensions)


def order_value_quantiles(store: Store) -> DataFrame:
    """Compute the median and upper quantiles of order totals by month, channel and currency."""
    orders = paid_dated_orders(store, "channel", "currency_code", "total").dropna(
        subset="total"
    )
    keys = ["order_month", "channel", "currency_code"]
    return quantile_summary(orders, keys, "total", ORDER_VALUE_QUANTILES).select(
        *keys,
        F.col("count").alias("order_count"),
        F.col("min").alias("min_total"),
        *ORDER_VALUE_QUANTILES,
        F.col("max").alias("max_total"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [decimal_sum(name).alias(name) for name in names]
