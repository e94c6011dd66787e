"""SKU recommendations by implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008).

Each purchase is one entry in the matrix factorised by alternating least squares (ALS), so cost
scales with the number of purchases and no purchase pairs are generated. A customer's score for a
SKU is the dot product of their factors plus a popularity bias, which dominates for customers with
little purchase history.

The top-k ranking is exact, but only SKUs whose factor norms are large enough to reach it are scored.
Rarely bought SKUs have small norms, so the longer a catalogue's tail, the more of it is pruned.
"""

import logging
from datetime import date

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.functions.dates import to_calendar_date
from orderloom.operators.inner_products import find_top_k_items
from orderloom.operators.joins import splittable_join
from orderloom.operators.sequences import with_place
from orderloom.plans.facts import sold_goods
from orderloom.sources.store import Store

log = logging.getLogger(__name__)

TOP_K = 5
ALS_PARAMS = {"rank": 48, "regParam": 1.0, "alpha": 10.0, "maxIter": 8, "seed": 0}
# Weight applied to the fraction of customers who have bought a SKU.
POPULARITY_WEIGHT = 2.0
# ALS partitions customers and SKUs into blocks, one per task.
PURCHASES_PER_BLOCK = 2_000_000
MIN_BLOCKS = 8


def purchases_before(store: Store, cutoff: date) -> DataFrame:
    """Return the distinct SKUs each registered customer bought before the cutoff."""
    sales = sold_goods(store, "customer_id").dropna(subset="customer_id")
    return (
        sales.where(to_calendar_date("order_date") < cutoff)
        .select("customer_id", "sku")
        .distinct()
    )


def recommend(purchases: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each customer's top ``k`` SKUs among those bought only by other customers."""
    purchases = stage(purchases.select("customer_id", "sku"))
    skus = _index_by_frequency(purchases, "sku", "item")
    customers = _index_by_frequency(purchases, "customer_id", "user")
    if not (n_customers := customers.count()):
        schema = "customer_id bigint, place int, sku string, score double"
        return purchases.sparkSession.createDataFrame([], schema)
    user_items = splittable_join(purchases, skus.drop("count"), ["sku"])
    user_items = stage(
        splittable_join(user_items, customers, ["customer_id"]).select("user", "item")
    )
    model = _factorised(user_items)

    popularity = (POPULARITY_WEIGHT * F.col("count") / n_customers).alias("bias")
    items = model.itemFactors.toDF("item", "vector").join(
        skus.select("item", popularity), "item"
    )
    top_k = find_top_k_items(
        model.userFactors.toDF("user", "vector"), items, user_items, k
    )
    log.info(
        "scored %.1f%% of all pairs of a customer and a SKU", 100 * top_k.share_scored
    )
    decoded = splittable_join(top_k.places, skus.drop("count"), ["item"]).join(
        customers, "user"
    )
    return decoded.select("customer_id", "place", "sku", "score")


def _index_by_frequency(purchases: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return each value's purchase ``count`` and a 1-based index by descending count."""
    ranked = with_place(purchases.groupBy(column).count(), "count", column, index_col)
    return stage(ranked.withColumn(index_col, F.col(index_col).cast("int")))


def _factorised(owned: DataFrame) -> ALSModel:
    n_blocks = max(MIN_BLOCKS, owned.count() // PURCHASES_PER_BLOCK)
    als = ALS(implicitPrefs=True, **ALS_PARAMS).setNumBlocks(n_blocks)
    return als.fit(owned.withColumn("rating", F.lit(1.0)))
