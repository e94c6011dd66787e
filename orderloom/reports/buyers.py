"""Buyer reports: cohort retention, distinct buyer counts and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import month_label, calendar_months_between
from orderloom.functions.text import extract_digits
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_dimension, id_salt, salted_join
from orderloom.plans.facts import paid_dated_orders, typed_orders
from orderloom.reports.accounts import ALL
from orderloom.sources.store import Store

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
MIN_PHONE_DIGITS = 7


def cohort_retention(store: Store) -> DataFrame:
    """Compute monthly customer retention by channel and first-order-month cohort."""
    orders = paid_dated_orders(store, "customer_id", "channel").dropna(
        subset="customer_id"
    )
    active_months = orders.groupBy("customer_id", "channel", "order_month").count()
    # Orders are pre-aggregated by month, so high-volume customers do not skew the window.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_counts = (
        active_months.withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", calendar_months_between("cohort_month", "order_month")
        )
        .groupBy("channel", "cohort_month", "months_since")
        .agg(F.count("*").alias("customers"), F.sum("count").alias("order_count"))
    )
    cohort_window = Window.partitionBy("channel", "cohort_month").orderBy(
        "months_since"
    )
    cohorts = cohort_counts.withColumn(
        "cohort_size", F.first("customers").over(cohort_window)
    )
    return cohorts.withColumn("retention", F.col("customers") / F.col("cohort_size"))


def distinct_buyers(store: Store) -> DataFrame:
    """Estimate distinct buyer emails, merging monthly HLL sketches for years and all time."""
    orders = paid_dated_orders(store, "buyer_email", "channel").dropna(
        subset="buyer_email"
    )
    monthly_sketches = orders.groupBy(
        "channel", month_label("order_date").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("buyer_email", SKETCH_BITS).alias("sketch"),
    )
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit(ALL))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("channel", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def resolve_buyer_identities(store: Store) -> DataFrame:
    """Assign one buyer group to orders transitively linked by account, email or phone."""
    orders = materialize(_anchored_orders(store))
    components = connected_components(orders.select("anchor", F.explode("anchors")))
    joined = lookup_dimension(
        orders.drop("anchors"), F.col("anchor"), components, "node", "order_id"
    )
    grouped = materialize(
        joined.select("order_id", F.coalesce("root", "anchor").alias("group_id"))
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_dimension(
        grouped, F.col("group_id"), sizes, "group_id", spread_by="order_id"
    )


def _anchored_orders(store: Store) -> DataFrame:
    """Return each order's ``anchors`` (lowest order id per identifier) and their minimum.

    Only anchors become graph nodes, so repeat orders do not grow the graph. An order with no
    identifiers uses its own id as its ``anchor``.
    """
    digits = extract_digits("telephone")
    identifiers = {
        "account": F.col("customer_id").cast("string"),
        "email": F.col("buyer_email"),
        "phone": F.when(
            (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
        ),
    }
    orders = typed_orders(store, "customer_id", "buyer_email", "telephone")
    orders = materialize(
        orders.withColumns(identifiers).select("order_id", *identifiers)
    )
    order_identifiers = orders.unpivot(
        "order_id", list(identifiers), "kind", "value"
    ).dropna()
    first_orders = order_identifiers.groupBy("kind", "value").agg(
        F.min("order_id").alias("anchor")
    )
    anchors = (
        salted_join(
            order_identifiers, first_orders, ["kind", "value"], id_salt("order_id")
        )
        .groupBy("order_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    anchor = F.coalesce(F.array_min("anchors"), "order_id").alias("anchor")
    return orders.join(anchors, "order_id", "left").select(
        "order_id", anchor, "anchors"
    )
