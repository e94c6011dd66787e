"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import to_calendar_date
from orderloom.functions.money import decimal_sum
from orderloom.plans.facts import paid_dated_orders
from orderloom.sources.store import Store

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "order_count", "spend")
MAX_ITERATIONS = 100
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def customer_measures(store: Store, as_of_date: date, currency: str) -> DataFrame:
    """Compute RFM per registered customer from paid orders in ``currency`` before ``as_of_date``."""
    orders = paid_dated_orders(store, "customer_id", "currency_code", "total").where(
        F.col("customer_id").isNotNull()
        & (to_calendar_date("order_date") < as_of_date)
        & (F.col("currency_code") == currency)
        & (F.col("total") > 0)
    )
    return orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_date), to_calendar_date(F.max("order_date"))).alias(
            "recency_days"
        ),
        F.count("*").alias("order_count"),
        decimal_sum("total").alias("spend"),
    )


def with_segments(customers: DataFrame, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment``. A log transform keeps outliers from dominating the centroids."""
    log_features = array_to_vector(F.array(*map(F.log1p, RFM_COLUMNS)))
    features_df = materialize(customers.withColumn("logarithms", log_features))
    if features_df.isEmpty():
        return features_df.select(*customers.columns, F.lit(0).alias("segment"))
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    scaled = scaler.fit(features_df).transform(features_df)
    # The block solver, which Spark may select automatically, fails with very few customers.
    kmeans = KMeans(
        k=NUM_SEGMENTS, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=seed, solver="row"
    )
    segmented = kmeans.fit(scaled).transform(scaled)
    return segmented.select(*customers.columns, F.col("prediction").alias("segment"))
