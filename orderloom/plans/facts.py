"""Typed order and line fact tables for accounting and analysis. Unparseable values become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import as_number
from orderloom.functions.parties import is_wholesale
from orderloom.functions.skus import SHIPPING_SKU, warehouse_code
from orderloom.functions.text import as_id, or_empty, null_if_empty
from orderloom.plans.items import detailed_items, with_order
from orderloom.plans.lines import choose_by_item_type, item_code
from orderloom.plans.orders import is_paid, order_attributes, with_role
from orderloom.profiles import US
from orderloom.sources.store import Store

RETAIL = "retail"
WHOLESALE = "wholesale"


def _parse_customer_id(text: str) -> Column:
    return F.nullif(as_id(text), F.lit(0))


def _normalize_email(text: str) -> Column:
    return null_if_empty(F.lower(F.trim(text)))


def _normalize_code(text: str) -> Column:
    return F.upper(F.trim(or_empty(text)))


# Maps each typed order column to its source attribute and parser.
_TYPED_COLUMNS = {
    "customer_id": ("customer_id", _parse_customer_id),
    "buyer_email": ("email", _normalize_email),
    "currency_code": ("currency_code", _normalize_code),
    "ship_country": ("ship_country", _normalize_code),
    "ship_state": ("ship_state", _normalize_code),
    "total": ("order_total", as_number),
    "tax": ("order_tax", as_number),
    "shipping": ("shipping_fee", as_number),
}


def typed_orders(store: Store, *columns: str) -> DataFrame:
    """Return each order's header, ``order_month`` and ``paid``, followed by the requested columns.

    Each name is either an ``order_facts`` column or a raw attribute, which remains a string.
    Requesting only the required columns keeps rows for other keys out of the pivot.
    """
    parsers = {
        name: _TYPED_COLUMNS.get(name, (name, F.col))
        for name in columns
        if name != "channel"
    }
    attributes = [attribute for attribute, _ in parsers.values()]
    values = {name: parse(attribute) for name, (attribute, parse) in parsers.items()}
    if "channel" in columns:
        orders = with_role(order_attributes(store, ["customer_id", *attributes]), store)
        values["channel"] = F.when(is_wholesale("user_role"), WHOLESALE).otherwise(
            RETAIL
        )
    else:
        orders = order_attributes(store, attributes)
    return orders.select(
        "order_id",
        "order_date",
        month_of("order_date").alias("order_month"),
        "status",
        is_paid().alias("paid"),
        *[values[name].alias(name) for name in columns],
    )


def paid_dated_orders(store: Store, *columns: str) -> DataFrame:
    """Return the typed orders that count towards monthly sales: paid, with a non-null date."""
    return typed_orders(store, *columns).where(
        F.col("paid") & F.col("order_date").isNotNull()
    )


def order_facts(store: Store) -> DataFrame:
    """Return one typed row per order.

    Guests have a null ``customer_id``. Currencies are not converted.
    """
    return typed_orders(
        store,
        *("customer_id", "buyer_email", "channel", "payment_method", "currency_code"),
        *("ship_country", "ship_state", "total", "tax", "shipping"),
    )


def line_measure(name: str) -> Column:
    """Return an item's ``units``, ``amount`` or ``tax`` as a numeric column.

    Unlike in the feeds, a shipping line's amount is its own cost, so multiple lines sum correctly.
    """
    attribute, shipping_value = {
        "units": ("qty", "1"),
        "amount": ("line_total", F.col("cost")),
        "tax": ("line_tax", "0"),
    }[name]
    return as_number(choose_by_item_type(F.col(attribute), shipping_value))


def items_with_measures(store: Store) -> DataFrame:
    """Return detailed items with their US warehouse ``sku``, ``units``, ``amount`` and ``tax``."""
    items = _with_warehouse_sku(
        detailed_items(store, "qty", "line_total", "line_tax", "cost")
    )
    return items.withColumns(
        {name: line_measure(name) for name in ("units", "amount", "tax")}
    )


def line_facts(store: Store) -> DataFrame:
    """Return one typed row per order line, exported or not, with its US warehouse SKU."""
    orders = typed_orders(store, "customer_id", "channel", "currency_code").drop(
        "status"
    )
    return with_order(items_with_measures(store), orders, store).select(
        "order_item_id",
        *orders.columns,
        "order_type",
        "sku",
        "goods",
        "units",
        "amount",
        "tax",
    )


def sold_goods(store: Store, *order_columns: str) -> DataFrame:
    """Return ``sku`` and ``units`` for paid lines that affect inventory, joined to typed orders."""
    items = _with_warehouse_sku(detailed_items(store, "qty"))
    items = items.withColumn("units", line_measure("units"))
    goods = items.where(F.col("goods") & (F.col("units") > 0))
    orders = typed_orders(store, *order_columns).where("paid")
    return with_order(
        goods.select("order_item_id", "order_id", "sku", "units"), orders, store
    )


def _with_warehouse_sku(items: DataFrame) -> DataFrame:
    items_with_sku = items.withColumn("sku", warehouse_code(item_code(US)))
    return items_with_sku.withColumns(
        {"goods": ~F.col("sku").isin("", SHIPPING_SKU), "sku": null_if_empty("sku")}
    )
