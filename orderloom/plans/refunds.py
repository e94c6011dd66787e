"""Refunds as credit lines against the original invoices. Refunds do not appear in any feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.money import SUM_TYPE, as_number, decimal_sum, coalesce_zero
from orderloom.operators.attributes import pivot_attributes
from orderloom.operators.joins import IdFilter, id_salt, splittable_join, salted_join
from orderloom.operators.sequences import SlicedWindow
from orderloom.plans.excerpts import only_orders
from orderloom.plans.facts import items_with_measures, typed_orders
from orderloom.plans.lines import invoice_number
from orderloom.plans.orders import order_headers
from orderloom.profiles import StoreProfile
from orderloom.sources.store import Store

REFUND_POST = "shop_order_refund"
REFUND_KEYS = {"refunded": "_refund_amount"}


def all_refunds(store: Store) -> DataFrame:
    """Return ``refund_id``, ``refund_date``, the ``refunded`` amount and the parent ``order_id``."""
    posts = store.posts.where(F.col("post_type") == REFUND_POST).select(
        F.col("id").alias("refund_id"),
        F.col("post_date").alias("refund_date"),
        F.col("post_parent").alias("order_id"),
    )
    meta = store.postmeta.withColumnRenamed("post_id", "refund_id")
    refunds = posts.join(
        pivot_attributes(meta, "refund_id", REFUND_KEYS), "refund_id", "left"
    )
    return refunds.withColumn("refunded", as_number("refunded"))


def orphan_refunds(store: Store) -> DataFrame:
    """Return refunds with no matching parent order, and therefore no invoice to credit."""
    joined = splittable_join(
        all_refunds(store), order_headers(store), ["order_id"], "left"
    )
    return joined.where(F.isnull("status")).drop("order_date", "status")


def credit_lines(store: Store, profile: StoreProfile) -> DataFrame:
    """Return each refund's items as stored, from ``line_no`` 1, plus a balancing line 0.

    Line 0 holds the residual, so a refund's amounts and taxes sum to the negated refund amount.
    """
    orders = typed_orders(store, "currency_code").select("order_id", "currency_code")
    refunds = splittable_join(all_refunds(store), orders, ["order_id"])
    refunds, refund_ids = IdFilter.stored(refunds, "refund_id")

    items = refund_ids.rows_of(
        items_with_measures(only_orders(store, refund_ids)), "order_id"
    )
    items = items.withColumnRenamed("order_id", "refund_id")
    window = SlicedWindow(["refund_id"], ["order_item_id"])
    item_columns = ("sku", "units", "amount", "tax")
    items = window.split(items.select("refund_id", "order_item_id", *item_columns))
    item_lines = window.with_number(items, "line_no").select(
        "refund_id", "line_no", *item_columns
    )

    totals = items.groupBy("refund_id").agg(
        (decimal_sum("amount") + decimal_sum("tax")).alias("listed")
    )
    residual = (-F.col("refunded") - coalesce_zero("listed")).alias("amount")
    balancing_lines = refunds.join(totals, "refund_id", "left").select(
        "refund_id", F.lit(0).alias("line_no"), residual
    )
    lines = materialize(
        item_lines.unionByName(balancing_lines, allowMissingColumns=True)
    )
    return salted_join(lines, refunds, ["refund_id"], id_salt("line_no")).select(
        *("refund_id", F.col("line_no").cast("int"), "order_id"),
        invoice_number(profile).alias("invoice_no"),
        *(
            "refund_date",
            "currency_code",
            "sku",
            "units",
            F.col("amount").cast(SUM_TYPE),
            "tax",
        ),
    )
