"""Data quality checks on orders before they are shipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.functions.dates import seconds_between
from orderloom.functions.money import as_number, is_number
from orderloom.functions.text import extract_digits, is_blank, simplified
from orderloom.operators.sequences import SlicedWindow
from orderloom.operators.similar_text import find_similar_pairs
from orderloom.plans.boundaries import pending_adjacent_flags
from orderloom.plans.facts import paid_dated_orders
from orderloom.plans.orders import (
    DELIVERY_FIELDS,
    order_attributes,
    order_headers,
    with_status,
)
from orderloom.plans.pending import PAYMENT_LINE
from orderloom.profiles import StoreProfile
from orderloom.sources.store import Store

# Columns needed to pick and deliver a line, or to diagnose a validation failure.
DELIVERY_COLUMNS = (
    *(
        "order_item_id",
        "order_id",
        "invoice_no",
        "model",
        "warehouse_sku",
        "description",
    ),
    *(
        "quantity",
        "amount",
        "ship_name",
        "ship_address_2",
        "ship_state",
        *DELIVERY_FIELDS,
    ),
)
# A matching order within this many seconds is treated as a duplicate checkout submission.
RESUBMIT_WINDOW_SECONDS = 600


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``quarantined`` columns to materialized order lines.

    One invalid line quarantines its whole order. The ledger records lines by order and type, so
    a partially exported order could never be completed.
    """
    quantity = as_number("quantity", "decimal(26,14)")
    error_flags = {
        "bad_amount": ~is_number("amount"),
        "bad_quantity": quantity.isNull()
        | (quantity <= 0)
        | (quantity != F.floor(quantity)),
        "no_address": F.greatest(*map(is_blank, DELIVERY_FIELDS)),
        "no_sku": is_blank("model"),
    }
    reasons = F.array_compact(
        F.array(*[F.when(flag, name) for name, flag in error_flags.items()])
    )
    quarantined_orders = (
        lines.where(F.greatest(*error_flags.values())).select("order_id").distinct()
    )
    # Staging lets Spark broadcast this table if it is small, or else split a skewed order.
    quarantined_orders = stage(
        quarantined_orders.withColumn("quarantined", F.lit(True))
    )
    flagged_lines = lines.withColumn("reasons", reasons).join(
        quarantined_orders, "order_id", "left"
    )
    return flagged_lines.fillna(False, "quarantined")


def find_repeatedly_opened_orders(store: Store, profile: StoreProfile) -> DataFrame:
    """Count duplicate lines in paid pending orders the legacy boundary rule opens repeatedly."""
    opening_flags = {
        "extra_payments": F.col("payment_flag") == PAYMENT_LINE,
        "extra_affiliate_lines": F.col("shows_affiliate"),
        "extra_packaging": F.col("needs_packaging"),
    }
    duplicate_counts = [
        F.greatest(F.count_if(flag) - 1, F.lit(0)).alias(n)
        for n, flag in opening_flags.items()
    ]
    orders = (
        pending_adjacent_flags(store, profile)
        .groupBy("order_id")
        .agg(*duplicate_counts)
    )
    paid_orders = with_status(order_headers(store), profile.payment_statuses).select(
        "order_id"
    )
    return orders.where(F.col("extra_payments") > 0).join(paid_orders, "order_id")


def find_duplicate_orders(store: Store) -> DataFrame:
    """Return paid orders placed shortly after one with the same buyer, currency and total."""
    match_keys = ["buyer_email", "currency_code", "total"]
    window = SlicedWindow(match_keys, ["order_date", "order_id"])
    orders = (
        paid_dated_orders(store, *match_keys)
        .select(*match_keys, *window.order_by)
        .dropna()
    )
    with_previous = window.with_previous(
        window.split(orders), "previous", *window.order_by
    )
    gap_seconds = seconds_between("previous.order_date", "order_date")
    return with_previous.where(gap_seconds <= RESUBMIT_WINDOW_SECONDS).select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        F.floor(gap_seconds).cast("bigint").alias("gap_seconds"),
        "total",
    )


def find_similar_addresses(store: Store) -> DataFrame:
    """Pair delivery addresses at edit distance 1 or 2 that share country, postcode and digits."""
    fields = {
        "country": "ship_country",
        "postcode": "ship_postcode",
        "address": "ship_address_1",
    }
    addresses = order_attributes(store, fields.values()).select(
        *[simplified(attribute).alias(name) for name, attribute in fields.items()]
    )
    address_counts = addresses.groupBy(*fields).count().dropna()
    address_counts = address_counts.withColumn("digits", extract_digits("address"))
    return find_similar_pairs(
        address_counts, ["country", "postcode", "digits"], "address"
    ).select(
        "country",
        "postcode",
        F.col("a.address").alias("address_a"),
        F.col("b.address").alias("address_b"),
        "distance",
        F.col("a.count").alias("orders_a"),
        F.col("b.count").alias("orders_b"),
    )
