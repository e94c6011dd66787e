"""Order headers, attributes and customer details."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.functions.parties import (
    card_brand,
    first_role,
    is_wholesale,
    printed_name,
)
from orderloom.functions.text import as_id, or_empty
from orderloom.operators.attributes import pivot_attributes
from orderloom.operators.joins import lookup_dimension
from orderloom.profiles import PAID_STATUSES
from orderloom.sources.store import Store

ORDER_POST = "shop_order"
ROLE_MAP_KEY = "wpxa_capabilities"

_ADDRESS_PARTS = (
    "first_name",
    "last_name",
    "company",
    "address_1",
    "address_2",
    "city",
    "state",
    "postcode",
    "country",
)

# Maps each order attribute to its meta key in the source table.
ORDER_KEYS = {
    "customer_id": "_customer_user",
    "email": "_billing_email",
    "telephone": "_billing_phone",
    **{f"bill_{part}": f"_billing_{part}" for part in _ADDRESS_PARTS},
    **{f"ship_{part}": f"_shipping_{part}" for part in _ADDRESS_PARTS},
    "order_total": "_order_total",
    "order_tax": "_order_tax",
    "shipping_fee": "_order_shipping",
    "currency_code": "_order_currency",
    "payment_method": "_payment_method",
    "paid_date": "_paid_date",
    "retail_price": "_price",
    "wholesale_price": "_wholesale_price",
    "card_type": "_wc_moneris_card_type",
    "card_expiry": "_wc_moneris_card_expiry_date",
    "card_last4": "_wc_moneris_account_four",
    "receipt_id": "_wc_moneris_receipt_id",
    "reference_num": "_wc_moneris_reference_num",
}

# Address fields required for delivery.
DELIVERY_FIELDS = ("ship_address_1", "ship_city", "ship_postcode", "ship_country")

# Maps each display name to its component attributes, in order.
NAME_PARTS = {
    "bill_name": ("bill_company", "bill_first_name", "bill_last_name"),
    "ship_name": ("ship_company", "ship_first_name", "ship_last_name"),
    "payer_name": ("bill_first_name", "bill_last_name"),
}


def is_paid(status_col: str = "status") -> Column:
    """Return whether the status column indicates a paid order."""
    return F.col(status_col).isin(*PAID_STATUSES)


def with_status(df: DataFrame, statuses: Collection[str]) -> DataFrame:
    """Filter orders or lines to the given statuses."""
    return df.where(F.col("status").isin(*statuses))


def as_of(store: Store, cutoff: datetime) -> Store:
    """Return the store without posts created after ``cutoff``. Posts with a null date are kept."""
    created_at = F.col("post_date")
    posts = store.posts.where(
        created_at.isNull() | (created_at <= timestamp_ntz_lit(cutoff))
    )
    return store.replace(posts=posts)


def order_headers(store: Store) -> DataFrame:
    """Return ``order_id``, ``order_date`` and ``status`` per order. Refund posts are excluded."""
    return store.posts.where(F.col("post_type") == ORDER_POST).select(
        F.col("id").alias("order_id"),
        F.col("post_date").alias("order_date"),
        F.col("post_status").alias("status"),
    )


def with_attributes(
    orders: DataFrame, store: Store, names: Collection[str]
) -> DataFrame:
    """Add the given attributes as raw strings, reading only the rows for their meta keys.

    Requesting a display name from ``NAME_PARTS`` also adds its component attributes.
    """
    meta_keys = {
        part: ORDER_KEYS[part]
        for name in names
        for part in NAME_PARTS.get(name, [name])
    }
    if not meta_keys:
        return orders
    meta = store.attributes("postmeta", meta_keys.values()).withColumnRenamed(
        "post_id", "order_id"
    )
    display_names = {
        name: printed_name(*NAME_PARTS[name]) for name in names if name in NAME_PARTS
    }
    enriched = orders.join(
        pivot_attributes(meta, "order_id", meta_keys), "order_id", "left"
    )
    return enriched.withColumns(display_names)


def order_attributes(
    store: Store, names: Collection[str] = tuple(ORDER_KEYS)
) -> DataFrame:
    """Return one wide row per order with its header and the given attributes."""
    return with_attributes(order_headers(store), store, names)


def customer_roles(store: Store) -> DataFrame:
    """Return the role and a wholesale flag for each user who has a role map."""
    meta = store.attributes("usermeta", [ROLE_MAP_KEY])
    role_maps = pivot_attributes(
        meta, "user_id", {"role_map": ROLE_MAP_KEY}, "umeta_id"
    )
    roles = role_maps.select("user_id", first_role("role_map").alias("user_role"))
    return roles.withColumn("wholesale", is_wholesale("user_role"))


def with_role(orders: DataFrame, store: Store) -> DataFrame:
    """Look up ``user_role`` by the raw ``customer_id``; it is empty for guests and deleted users."""
    roles = customer_roles(store).select("user_id", "user_role")
    joined = lookup_dimension(
        orders, as_id("customer_id"), roles, "user_id", spread_by="order_id"
    )
    return joined.withColumn("user_role", or_empty("user_role"))


def order_parties(store: Store) -> DataFrame:
    """Return each order's customer role, display names and card brand."""
    orders = order_attributes(store, ["customer_id", "card_type", *NAME_PARTS])
    return with_role(orders, store).select(
        "order_id",
        "user_role",
        *NAME_PARTS,
        card_brand("card_type").alias("card_brand"),
    )
