"""Reporting jobs for a shop's orders. Jobs prefixed with ``approx`` use fixed-size sketches.

Jobs that read the ledger use the one committed to ``archive``, if provided.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import RUN_TIME
from orderloom.profiles import US, StoreProfile
from orderloom.reports import accounts, backlog, buyers, heavy_hitters, stock
from orderloom.sources.archive import read_current_store
from orderloom.sources.store import read_store


def export_backlog_aging(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Summarize the export backlog by status, line type and age."""
    store = read_current_store(spark, source, archive, profile)
    return backlog.backlog_by_age(store, run_time.date())


def approx_export_delay(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Estimate order export latency per month and line type."""
    return backlog.export_delays(read_current_store(spark, source, archive, profile))


def card_settlement_daily(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Sum pending payments by day, currency and card brand for bank reconciliation."""
    return accounts.card_settlement(
        read_current_store(spark, source, archive, profile), profile
    )


def tax_by_jurisdiction(spark: SparkSession, source: str) -> DataFrame:
    """Report tax collected per month, destination and tax code, for tax returns."""
    return accounts.tax_collected(read_store(spark, source))


def affiliate_commissions(spark: SparkSession, source: str) -> DataFrame:
    """Sum the commission owed to each affiliate per month."""
    return accounts.commissions_owed(read_store(spark, source))


def coupon_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, buyers, discount and revenue per coupon code."""
    return accounts.coupon_performance(read_store(spark, source))


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue per currency by month, channel and line type, with subtotals."""
    return accounts.revenue_with_subtotals(read_store(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail order values per month, channel and currency."""
    return accounts.order_value_quantiles(read_store(spark, source))


def warehouse_pick_totals(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Sum the units to pick per SKU for the next export, including packaging."""
    return stock.pick_totals(
        read_current_store(spark, source, archive, profile), profile
    )


def sku_rolling_demand(spark: SparkSession, source: str) -> DataFrame:
    """Report each SKU's daily units with trailing 7-day and 28-day totals, for restocking."""
    return stock.rolling_demand(read_store(spark, source))


def top_skus_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Rank the ten most shipped SKUs per destination state, to guide inventory placement."""
    return stock.best_sellers_by_state(read_store(spark, source))


def frequent_sku_kits(spark: SparkSession, source: str) -> DataFrame:
    """Find SKUs that are frequently ordered together, as candidates for pre-packed kits."""
    return stock.kit_candidates(read_store(spark, source))


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Measure monthly customer retention for each first-purchase cohort."""
    return buyers.cohort_retention(read_store(spark, source))


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per channel, including guests."""
    return buyers.distinct_buyers(read_store(spark, source))


def buyer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve guest and account orders to buyer identities by shared account, email or phone."""
    return buyers.resolve_buyer_identities(read_store(spark, source))


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy-hitter products, customers and posts in the key/value tables."""
    return heavy_hitters.find_heavy_hitters(read_store(spark, source))
