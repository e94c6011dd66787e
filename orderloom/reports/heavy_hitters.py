"""Detect heavy hitters in the raw key/value tables that could cause data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.items import ITEM_KEYS
from orderloom.plans.orders import ORDER_KEYS
from orderloom.sources.store import Store

# Tracking this many values keeps the sketch's error below 0.1% of the row count.
TRACKED_VALUES = 4096
# Midpoint between 1% (must be reported) and 0.5% (must not be reported).
MIN_REPORTED_SHARE = 0.0075
# At most this many values can each account for 0.5% of the rows.
MAX_REPORTED = 200


def find_heavy_hitters(store: Store) -> DataFrame:
    """Find the products, customers and posts with a frequency of roughly 1% or more.

    Each task maintains one fixed-size sketch, and only the sketches are shuffled.
    """
    products = _meta_values(store.order_itemmeta, ITEM_KEYS["product_id"])
    customers = _meta_values(store.postmeta, ORDER_KEYS["customer_id"])
    posts = store.postmeta.select(F.col("post_id").alias("value"))
    return (
        _sketch_heavy_hitters("product", products)
        .unionByName(_sketch_heavy_hitters("customer", customers))
        .unionByName(_sketch_heavy_hitters("post", posts))
    )


def _meta_values(meta: DataFrame, key: str) -> DataFrame:
    return (
        meta.where(F.col("meta_key") == key)
        .select(F.col("meta_value").alias("value"))
        .dropna()
    )


def _sketch_heavy_hitters(kind: str, df: DataFrame) -> DataFrame:
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(MAX_REPORTED), F.lit(TRACKED_VALUES)
    )
    summary = df.agg(top_k.alias("top"), F.count("*").alias("population"))
    candidates = summary.select(F.inline("top"), "population")
    return candidates.where(
        F.col("count") >= F.col("population") * MIN_REPORTED_SHARE
    ).select(
        F.lit(kind).alias("kind"),
        F.col("item").cast("string"),
        F.col("count").alias("estimate"),
        "population",
    )
