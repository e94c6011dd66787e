"""Select one tax code, coupon, shipping charge and commission per order from its related rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import as_id, or_empty, split_part
from orderloom.operators.attributes import last_per_key
from orderloom.plans.items import COUPON_ITEM, ITEM_KEYS, SHIPPING_ITEM, TAX_ITEM
from orderloom.plans.orders import order_headers
from orderloom.sources.store import Store

# The context of referrals whose reference is an order id.
ORDER_CONTEXT = "woocommerce"


def order_referrals(referrals: DataFrame) -> DataFrame:
    """Return order referrals with ``order_id`` parsed from the reference, or null if invalid."""
    return referrals.where(F.col("context") == ORDER_CONTEXT).select(
        as_id("reference").alias("order_id"), "referral_id", "affiliate_id", "amount"
    )


def with_item_extras(orders: DataFrame, store: Store) -> DataFrame:
    """Add columns from each order's first tax item, last coupon and last shipping item.

    The shipping cost comes from the last shipping item only, and defaults to ``0`` if not stored.
    """
    meta = store.attributes("order_itemmeta", [ITEM_KEYS["cost"]])
    cost_rows = meta.where(F.col("meta_key") == ITEM_KEYS["cost"])
    costs = last_per_key(cost_rows.drop("meta_key"), ["order_item_id"], ["meta_id"])
    cost = F.when(F.col("meta_id").isNull(), "0").otherwise(F.col("meta_value"))
    items = (
        _ancillary_items(store)
        .join(costs, "order_item_id", "left")
        .withColumn("cost", cost)
    )
    shipping = F.max(_item_struct(SHIPPING_ITEM, "cost")).alias("shipping")
    extras = items.groupBy("order_id").agg(*_label_aggregates(), shipping)
    columns = {
        "shipping_item_id": F.col("shipping.order_item_id"),
        "shipping_code": F.col("shipping.order_item_name"),
        "shipping_cost": F.when(F.col("shipping").isNull(), "0").otherwise(
            F.col("shipping.cost")
        ),
    }
    return _with_codes(orders, extras).withColumns(columns).drop("shipping")


def with_tax_and_coupon(orders: DataFrame, store: Store) -> DataFrame:
    """Add only ``tax_label``, ``tax_code`` and ``coupon_code``, without reading item attributes."""
    return _with_codes(
        orders, _ancillary_items(store).groupBy("order_id").agg(*_label_aggregates())
    )


def with_affiliate_amount(orders: DataFrame, store: Store) -> DataFrame:
    """Add each order's latest referral amount, or an empty string. Amounts are never summed."""
    amounts = order_referrals(store.referrals).select(
        "order_id", "referral_id", F.col("amount").alias("affiliate_amount")
    )
    latest_amounts = last_per_key(amounts, ["order_id"], ["referral_id"]).drop(
        "referral_id"
    )
    joined = orders.join(latest_amounts, "order_id", "left")
    return joined.withColumn("affiliate_amount", or_empty("affiliate_amount"))


def order_extras(store: Store) -> DataFrame:
    """Return the tax, coupon, shipping and affiliate columns for every order."""
    orders = order_headers(store).select("order_id")
    return with_affiliate_amount(with_item_extras(orders, store), store)


def _ancillary_items(store: Store) -> DataFrame:
    is_ancillary = F.col("order_item_type").isin(TAX_ITEM, COUPON_ITEM, SHIPPING_ITEM)
    return store.order_items.where(is_ancillary)


def _item_struct(item_type: str, *columns: str) -> Column:
    """Build a struct that sorts by item id for items of this type, or null for other items."""
    item = F.struct("order_item_id", "order_item_name", *columns)
    return F.when(F.col("order_item_type") == item_type, item)


def _label_aggregates() -> list[Column]:
    return [
        F.min(_item_struct(TAX_ITEM))["order_item_name"].alias("tax_label"),
        F.max(_item_struct(COUPON_ITEM))["order_item_name"].alias("coupon"),
    ]


def _with_codes(orders: DataFrame, extras: DataFrame) -> DataFrame:
    """Join the per-order extras. The tax code is the third part of a label like ``CA-ON-HST-1``."""
    codes = {
        "tax_code": split_part("tax_label", "-", 3),
        "coupon_code": or_empty("coupon"),
    }
    return orders.join(extras, "order_id", "left").withColumns(codes).drop("coupon")
