"""Machine learning jobs on store orders. Jobs with a ``cutoff`` train only on data before it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import RUN_TIME
from orderloom.models.anomalies import build_review_queue
from orderloom.models.demand import forecast_weekly_demand
from orderloom.models.payment_risk import predict_failure_risk
from orderloom.models.recommendations import purchases_before, recommend
from orderloom.models.segments import customer_measures, with_segments
from orderloom.profiles import US, StoreProfile
from orderloom.sources.archive import read_current_store
from orderloom.sources.store import read_store

TRAINING_CUTOFF = date(2024, 7, 1)
FIRST_FORECAST_WEEK = date(2024, 12, 2)


def payment_failure_model(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict failure or cancellation risk from checkout details for orders from ``cutoff`` on."""
    return predict_failure_risk(read_store(spark, source), cutoff)


def sku_demand_forecast(
    spark: SparkSession, source: str, cutoff: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast each SKU's weekly units four weeks ahead, for inventory planning."""
    return forecast_weekly_demand(read_store(spark, source), cutoff)


def customer_segments(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    currency: str = "USD",
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return with_segments(
        customer_measures(read_store(spark, source), run_time.date(), currency)
    )


def product_recommendations(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend to each customer five SKUs that they have not bought yet."""
    return recommend(purchases_before(read_store(spark, source), cutoff))


def order_anomaly_review(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Rank paid pending orders by anomaly score for manual review before shipping."""
    return build_review_queue(
        read_current_store(spark, source, archive, profile), profile
    )
