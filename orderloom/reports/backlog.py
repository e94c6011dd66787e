"""Reports on backlog size, backlog age and export latency."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    UNDATED,
    to_calendar_date,
    month_of,
    seconds_between,
)
from orderloom.operators.quantiles import quantile_summary
from orderloom.plans.items import typed_items
from orderloom.plans.orders import order_headers
from orderloom.plans.pending import is_processed, pending_groups
from orderloom.sources.schemas import LEDGER_KEY
from orderloom.sources.store import Store

DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def backlog_by_age(store: Store, as_of_date: date) -> DataFrame:
    """Count pending lines and orders by status, line type and age bucket in calendar days."""
    age_days = F.datediff(F.lit(as_of_date), to_calendar_date("order_date"))
    age_bucket = (
        F.when(age_days.isNull(), UNDATED)
        .when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days <= 90, "31-90")
        .otherwise("91+")
    )
    return (
        pending_groups(typed_items(store), store.ledger)
        .join(order_headers(store), "order_id")
        .groupBy("status", "order_type", age_bucket.alias("age_band"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def export_delays(store: Store) -> DataFrame:
    """Compute quantiles of seconds from order creation to first export, by month and line type."""
    exports = store.ledger.where(is_processed()).groupBy(*LEDGER_KEY)
    exports = exports.agg(F.min("processed_date").alias("exported_at"))
    delays = exports.join(
        order_headers(store).dropna(subset="order_date"), "order_id"
    ).select(
        month_of("order_date").alias("order_month"),
        "order_type",
        F.floor(seconds_between("order_date", "exported_at"))
        .cast("bigint")
        .alias("delay"),
    )
    keys = ["order_month", "order_type"]
    return quantile_summary(delays, keys, "delay", DELAY_QUANTILES).select(
        *keys,
        F.col("count").alias("order_count"),
        *DELAY_QUANTILES,
        F.col("max").alias("max_seconds")
    )
