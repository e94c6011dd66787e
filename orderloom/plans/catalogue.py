"""SKU lookup tables for products and variations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.skus import (
    marks_subscription,
    parse_subscription_terms,
    without_markers,
    without_terms,
)
from orderloom.functions.text import or_empty
from orderloom.sources.store import Store


def stored_skus(store: Store) -> DataFrame:
    """Return each post's ``sku`` as used in the feeds: the first stored value, even if null."""
    return store.skus.select("post_id", "sku")


def sku_catalogue(store: Store) -> DataFrame:
    """Return each post's SKU with the derived forms used to build item codes."""
    sku = or_empty("sku")
    return stored_skus(store).select(
        "post_id",
        sku.alias("sku"),
        marks_subscription("sku").alias("is_subscription"),
        without_markers("sku").alias("base_sku"),
        without_terms(sku).alias("cut_sku"),
        without_terms(without_markers("sku")).alias("cut_base_sku"),
    )


def subscription_terms(store: Store) -> DataFrame:
    """Parse subscription terms from each post's last stored SKU, skipping null or empty SKUs."""
    latest_skus = store.skus.select("post_id", F.col("last_sku").alias("sku"))
    terms = latest_skus.where(F.col("sku") != "").withColumns(
        parse_subscription_terms("sku")
    )
    return terms.withColumn("order_qty", F.col("months") + F.col("bonus"))
