"""Order items with their attributes, SKUs and line type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.skus import marks_subscription
from orderloom.functions.text import as_id
from orderloom.operators.attributes import pivot_attributes
from orderloom.operators.joins import (
    IdFilter,
    lookup_dimension,
    id_salt,
    filter_by_keys,
    salted_join,
)
from orderloom.plans.catalogue import stored_skus
from orderloom.plans.orders import order_headers
from orderloom.sources.store import Store

# Values of order_items.order_item_type.
PRODUCT_ITEM = "line_item"
SHIPPING_ITEM = "shipping"
TAX_ITEM = "tax"
COUPON_ITEM = "coupon"

# Line types: the values of order_type, which is part of the ledger key.
REGULAR = "regular"
SHIPPING = "shipping"
SUBSCRIPTION = "subscription"
LINE_TYPES = (REGULAR, SHIPPING, SUBSCRIPTION)

# Maps each item attribute to its meta key in the source table.
ITEM_KEYS = {
    "product_id": "_product_id",
    "variation_id": "_variation_id",
    "qty": "_qty",
    "line_subtotal": "_line_subtotal",
    "line_subtotal_tax": "_line_subtotal_tax",
    "line_total": "_line_total",
    "line_tax": "_line_tax",
    "cost": "cost",
}


def is_shipping_item() -> Column:
    """Return whether the row is a shipping charge."""
    return F.col("order_item_type") == SHIPPING_ITEM


def exportable_items(store: Store) -> DataFrame:
    """Return product and shipping items, including those whose ``order_id`` matches no order."""
    items = store.order_items.where(
        F.col("order_item_type").isin(PRODUCT_ITEM, SHIPPING_ITEM)
    )
    return items.withColumnRenamed("order_item_name", "item_name")


def with_item_attributes(items: DataFrame, store: Store, *attributes: str) -> DataFrame:
    """Add the given attributes as raw strings, reading only the rows for their meta keys."""
    meta_keys = {name: ITEM_KEYS[name] for name in attributes}
    meta = store.attributes("order_itemmeta", meta_keys.values())
    return items.join(
        pivot_attributes(meta, "order_item_id", meta_keys), "order_item_id", "left"
    )


def typed_items(store: Store, *attributes: str) -> DataFrame:
    """Return exportable items with the given attributes, product ``sku`` and ``order_type``."""
    items = with_item_attributes(
        exportable_items(store), store, "product_id", *attributes
    )
    order_type = (
        F.when(is_shipping_item(), SHIPPING)
        .when(marks_subscription("sku"), SUBSCRIPTION)
        .otherwise(REGULAR)
    )
    return _with_sku(items, store, "product_id", "sku").withColumn(
        "order_type", order_type
    )


def item_types(store: Store) -> DataFrame:
    """Return only the id and ``order_type`` columns of ``typed_items``.

    Only items that reference a subscription product can be subscription lines. These candidates
    are identified during the attribute scan, so all other items are classified without a shuffle.
    """
    meta_key = ITEM_KEYS["product_id"]
    columns = ["order_item_id", "order_id", "order_type"]
    meta = store.attributes("order_itemmeta", [meta_key]).where(
        F.col("meta_key") == meta_key
    )
    product_refs = meta.select("order_item_id", as_id("meta_value").alias("post_id"))
    subscriptions = stored_skus(store).where(marks_subscription("sku"))
    _, ids = IdFilter.stored(
        filter_by_keys(product_refs, subscriptions, ["post_id"]), "order_item_id"
    )
    candidates = store.replace(
        order_items=ids.rows_of(store.order_items, "order_item_id"),
        order_itemmeta=meta.where(ids.may_hold("order_item_id")),
    )
    others = ids.rows_without(exportable_items(store), "order_item_id")
    order_type = F.when(is_shipping_item(), SHIPPING).otherwise(REGULAR)
    return (
        typed_items(candidates)
        .select(*columns)
        .union(others.select(*columns[:2], order_type))
    )


def detailed_items(store: Store, *attributes: str) -> DataFrame:
    """Return ``typed_items`` with ``variation_sku`` added."""
    items = typed_items(store, "variation_id", *attributes)
    return _with_sku(items, store, "variation_id", "variation_sku")


def with_order(
    items: DataFrame, orders: DataFrame, store: Store, how: str = "inner"
) -> DataFrame:
    """Join items to their orders, salting the join key to handle skew from very large orders."""
    salt = id_salt("order_item_id")
    return salted_join(items, orders, ["order_id"], salt, how, exportable_items(store))


def item_rows(store: Store) -> DataFrame:
    """Return exportable items with all attributes. Header and SKU columns are null for orphans."""
    headers = order_headers(store).withColumn("has_order", F.lit(True))
    items = with_order(detailed_items(store, *ITEM_KEYS), headers, store, "left")
    has_order = F.col("has_order")
    order_type = F.when(has_order | is_shipping_item(), F.col("order_type")).otherwise(
        REGULAR
    )
    return items.select(
        "order_item_id",
        F.when(has_order, F.col("order_id")).alias("order_id"),
        "order_date",
        "status",
        "order_item_type",
        "item_name",
        *ITEM_KEYS,
        F.when(has_order, F.col("sku")).alias("sku"),
        F.when(has_order, F.col("variation_sku")).alias("variation_sku"),
        order_type.alias("order_type"),
    )


def _with_sku(
    items: DataFrame, store: Store, join_key: str, output_col: str
) -> DataFrame:
    skus = stored_skus(store).withColumnRenamed("sku", output_col)
    return lookup_dimension(
        items, as_id(join_key), skus, "post_id", spread_by="order_item_id"
    )
