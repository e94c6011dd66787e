"""Order lines: one row per exported item, with all columns used by the feeds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.scratch import stage
from orderloom.functions.money import unit_price
from orderloom.functions.skus import (
    SHIPPING_SKU,
    warehouse_code,
    without_markers,
    without_terms,
)
from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import IdFilter
from orderloom.plans.excerpts import restrict_to_orders, only_orders
from orderloom.plans.extras import with_affiliate_amount, with_item_extras
from orderloom.plans.items import (
    detailed_items,
    exportable_items,
    is_shipping_item,
    item_types,
    with_order,
)
from orderloom.plans.orders import (
    NAME_PARTS,
    ORDER_KEYS,
    order_headers,
    with_attributes,
    with_role,
    with_status,
)
from orderloom.plans.pending import join_backlog_items, pending_orders, with_stored_skus
from orderloom.profiles import StoreProfile
from orderloom.sources.feed_files import in_item_order
from orderloom.sources.store import Store

# The only two descriptions that a shipping line can have.
RETAIL_SHIPPING = "Flat Rate"
WHOLESALE_SHIPPING = "Wholesale Flat Rate"
# Skew threshold: an order with more lines than this is too large for a single task.
HUGE_ORDER_LINES = 1 << 18

LINE_COLUMNS = (
    *("order_item_id", "order_id", "order_date", "status", "invoice_no"),
    *(
        "order_type",
        "order_item_type",
        "customer_id",
        "email",
        "telephone",
        "user_role",
    ),
    *(name for name in ORDER_KEYS if name.startswith(("bill_", "ship_"))),
    *("order_total", "order_tax", "shipping_fee", "currency_code", "payment_method"),
    *("card_type", "card_last4", "card_expiry", "retail_price", "wholesale_price"),
    *("product_id", "variation_id", "quantity", "line_subtotal", "amount", "item_tax"),
    *("sku", "model", "warehouse_sku", "description", "price", "shipping_method"),
    *("shipping_code", "tax_code", "coupon_code", "affiliate_amount", "payment_flag"),
    *NAME_PARTS,
)


def invoice_number(profile: StoreProfile) -> Column:
    """Concatenate the store's invoice prefix and the order id."""
    return F.concat(F.lit(profile.invoice_prefix), F.col("order_id").cast("string"))


def invoiced_order(profile: StoreProfile) -> Column:
    """Extract the order id from ``invoice_no``."""
    return F.substr("invoice_no", F.lit(len(profile.invoice_prefix) + 1)).cast("bigint")


def choose_by_item_type(product_value: Column, shipping_value: Column | str) -> Column:
    """Select the product or shipping value. Shipping lines are exported as pseudo-products."""
    return F.when(is_shipping_item(), shipping_value).otherwise(product_value)


def item_code(profile: StoreProfile) -> Column:
    """Derive ``model`` for a ``detailed_items`` row using the store's SKU rules."""
    code = without_markers("sku")
    if profile.prefers_variation_sku:
        code = F.coalesce(null_if_empty("variation_sku"), code)
    if profile.cuts_sku_terms:
        code = without_terms(code)
    return choose_by_item_type(code, SHIPPING_SKU)


def priced_items(store: Store) -> DataFrame:
    """Return ``detailed_items`` with pricing columns. Shipping items also need ``with_charges``."""
    name = F.col("item_name")
    shipping_description = F.when(name == RETAIL_SHIPPING, name).otherwise(
        WHOLESALE_SHIPPING
    )
    return detailed_items(
        store, "qty", "line_subtotal", "line_total", "line_tax"
    ).withColumns(
        {
            "description": choose_by_item_type(name, shipping_description),
            "quantity": choose_by_item_type(F.col("qty"), "1"),
            "price": unit_price("line_total", "qty"),
            "amount": F.col("line_total"),
            "item_tax": choose_by_item_type(F.col("line_tax"), "0"),
        }
    )


def with_charges(lines: DataFrame) -> DataFrame:
    """Set each shipping line's price and amount to its order's ``shipping_cost``."""
    cost = F.col("shipping_cost")
    return lines.withColumns(
        {c: choose_by_item_type(F.col(c), cost) for c in ("price", "amount")}
    )


def priced_lines(store: Store, profiles: Sequence[StoreProfile]) -> DataFrame:
    """Return all order lines, exported or not, with their prices and each store's item codes."""
    code_columns = {}
    for profile in profiles:
        code_columns[f"model_{profile.code.lower()}"] = model = item_code(profile)
        code_columns[f"warehouse_sku_{profile.code.lower()}"] = warehouse_code(model)
    orders = with_item_extras(order_headers(store), store).select(
        "order_id", "shipping_cost"
    )
    lines = with_order(priced_items(store).withColumns(code_columns), orders, store)
    pricing_columns = ("description", "quantity", "price", "amount", "item_tax")
    return with_charges(lines).select(
        "order_item_id", "order_id", *code_columns, *pricing_columns
    )


def order_lines(
    store: Store,
    profile: StoreProfile,
    backlog: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    spread: bool = True,
) -> DataFrame:
    """Expand a backlog into order lines, reading only the data needed for ``columns``.

    Order-level data is first denormalized to one row per order, so the lines need only
    a single join on ``order_id``.
    """
    orders = _order_details(backlog, store, columns)
    items = priced_items(store).withColumn("model", item_code(profile))
    lines = with_charges(join_backlog_items(orders, items, store, spread)).withColumns(
        {
            "invoice_no": invoice_number(profile),
            "sku": choose_by_item_type(F.col("sku"), SHIPPING_SKU),
            "warehouse_sku": warehouse_code("model"),
            "shipping_method": F.lit(profile.shipping_method),
            "shipping_code": F.when(is_shipping_item(), F.col("shipping_code")),
        }
    )
    return lines.selectExpr(*columns)


def sized_order_lines(
    store: Store, profile: StoreProfile, backlog: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build ``order_lines``, counting lines first so that only skewed orders are salted.

    This avoids shuffling the wide rows of all other orders.
    """
    line_counts = exportable_items(store).groupBy("order_id").count()
    _, skewed_ids = IdFilter.stored(
        line_counts.where(F.col("count") > HUGE_ORDER_LINES), "order_id"
    )
    if not skewed_ids.count:
        return order_lines(store, profile, backlog, columns, spread=False)
    unskewed_store = store.replace(
        order_items=skewed_ids.rows_without(store.order_items, "order_id")
    )
    skewed_lines = order_lines(
        only_orders(store, skewed_ids),
        profile,
        skewed_ids.rows_of(backlog, "order_id"),
        columns,
    )
    return order_lines(unskewed_store, profile, backlog, columns, spread=False).union(
        skewed_lines
    )


def pending_order_lines(
    store: Store,
    profile: StoreProfile,
    statuses: Sequence[str] | None = None,
    columns: Sequence[str] = LINE_COLUMNS,
    excluded_item_type: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return the pending order lines, optionally filtered by order status.

    Items of ``excluded_item_type`` are filtered out early, unless they are their order's first
    pending line. If ``ordered`` is set, the lines are sorted with ``in_item_order``.
    """
    store, post_count = run_in_parallel(
        store.spark, partial(with_stored_skus, store), store.posts.count
    )
    backlog = pending_orders(store, item_types(store))
    backlog = backlog if statuses is None else with_status(backlog, statuses)
    backlog, order_ids = IdFilter.stored(backlog, "order_id")
    if excluded_item_type:
        is_first_line = IdFilter.of(backlog, "first_line").may_hold("order_item_id")
        is_needed = is_first_line | (F.col("order_item_type") != excluded_item_type)
        store = store.replace(order_items=store.order_items.where(is_needed))
    pruned_store = restrict_to_orders(
        store, order_ids, order_ids.count / max(post_count, 1), stage
    )
    lines = sized_order_lines(pruned_store, profile, backlog, columns)
    if not ordered:
        return lines
    return in_item_order(lines, backlog.agg(F.sum("line_count")).first()[0] or 0)


def _order_details(
    orders: DataFrame, store: Store, columns: Sequence[str]
) -> DataFrame:
    """Enrich orders. The role lookup shuffles them twice, so it runs first, on narrow rows."""
    attributes = [name for name in columns if name in ORDER_KEYS or name in NAME_PARTS]
    if "user_role" in columns:
        orders = with_role(with_attributes(orders, store, ["customer_id"]), store)
        attributes = [name for name in attributes if name != "customer_id"]
    orders = with_item_extras(with_attributes(orders, store, attributes), store)
    return (
        with_affiliate_amount(orders, store)
        if "affiliate_amount" in columns
        else orders
    )
