"""Jobs that flatten a directory of shop tables into orders, lines and facts.

Jobs that compute pending lines use the ledger committed to ``archive``, if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import resolve_output_dir
from orderloom.functions.dates import month_of
from orderloom.plans import (
    catalogue,
    extras,
    facts,
    items,
    lines,
    orders,
    pending,
    refunds,
    statuses,
)
from orderloom.plans.backlog import Backlog
from orderloom.plans.boundaries import pending_adjacent_flags
from orderloom.profiles import CA, US, StoreProfile
from orderloom.sources.archive import Archive, read_current_store
from orderloom.sources.store import read_store
from orderloom.sources.versioned import publish_table


def order_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each order's key/value rows into one wide row."""
    return orders.order_attributes(read_store(spark, source))


def order_parties(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each order's customer role, display names and card brand."""
    return orders.order_parties(read_store(spark, source))


def order_extras(spark: SparkSession, source: str) -> DataFrame:
    """Select each order's tax code, coupon, shipping charge and affiliate commission."""
    return extras.order_extras(read_store(spark, source))


def customer_roles(spark: SparkSession, source: str) -> DataFrame:
    """Extract each user's role and classify the user as wholesale or retail."""
    return orders.customer_roles(read_store(spark, source))


def sku_catalogue(spark: SparkSession, source: str) -> DataFrame:
    """List every SKU with and without its markers and subscription terms."""
    return catalogue.sku_catalogue(read_store(spark, source))


def subscription_terms(spark: SparkSession, source: str) -> DataFrame:
    """Parse paid months and bonus shipments from the catalogue's SKUs."""
    return catalogue.subscription_terms(read_store(spark, source))


def item_rows(spark: SparkSession, source: str) -> DataFrame:
    """Flatten every product and shipping item, with its order header, SKUs and line type."""
    return items.item_rows(read_store(spark, source))


def priced_lines(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order line's unit price and its item codes for both stores."""
    return lines.priced_lines(read_store(spark, source), [US, CA])


def pending_lines(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """List the lines not marked as exported in the ledger, and flag the payment lines."""
    store = read_current_store(spark, source, archive)
    return pending.pending_lines(pending.with_stored_skus(store))


def run_counts(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Compute dry-run export counts without writing any output."""
    store = read_current_store(spark, source, archive)
    counts = pending.run_counts(store)
    store.check()
    return counts


def update_backlog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Update the archive's persisted backlog and return the changed lines."""
    backlog = Backlog.of(Archive(resolve_output_dir(spark, output), profile))
    return backlog.update(
        read_current_store(spark, source, output, profile)
    ).altered_lines()


def stored_pending_lines(
    spark: SparkSession, source: str, profile: StoreProfile = US
) -> DataFrame:
    """List pending lines from an archive's persisted backlog without reading the shop tables."""
    return Backlog.of(Archive(Location(spark, source), profile)).state().table.rows


def stored_run_counts(
    spark: SparkSession, source: str, profile: StoreProfile = US
) -> DataFrame:
    """Compute dry-run export counts from an archive's backlog without reading the shop tables."""
    return Backlog.of(Archive(Location(spark, source), profile)).state().counts()


def order_lines_us(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Build the US store's pending lines with all columns used by its feeds."""
    return lines.pending_order_lines(read_current_store(spark, source, archive, US), US)


def order_lines_ca(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Build the Canadian store's pending lines with all columns used by its feeds."""
    return lines.pending_order_lines(read_current_store(spark, source, archive, CA), CA)


def adjacent_row_flags(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Flag pending lines using the legacy rule, which compares each line with the previous one."""
    return pending_adjacent_flags(read_current_store(spark, source, archive), US)


def order_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all orders as a typed fact table, partitioned by month."""
    df = facts.order_facts(read_store(spark, source))
    return _publish_by_month(df, resolve_output_dir(spark, output) / "order_facts")


def line_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all order lines as a typed fact table, partitioned by month."""
    df = facts.line_facts(read_store(spark, source))
    return _publish_by_month(df, resolve_output_dir(spark, output) / "line_facts")


def refund_credit_notes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Publish refunds as credit lines partitioned by month, with orphans in a separate table."""
    store = read_store(spark, source)
    output_dir = resolve_output_dir(spark, output)
    publish_table(refunds.orphan_refunds(store), output_dir / "refunds_without_order")
    df = refunds.credit_lines(store, profile).withColumn(
        "refund_month", month_of("refund_date")
    )
    return _publish_by_month(df, output_dir / "credit_notes", "refund_month").drop(
        "refund_month"
    )


def order_status_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the order headers with the change log applied."""
    store = read_store(spark, source)
    df = statuses.merge_statuses(store.posts, store.order_changes)
    return publish_table(df, resolve_output_dir(spark, output) / "order_statuses")


def order_status_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each order's status periods for point-in-time queries about past exports."""
    df = statuses.status_periods(read_store(spark, source).order_changes)
    return publish_table(df, resolve_output_dir(spark, output) / "status_history")


def _publish_by_month(
    df: DataFrame, path: Location, month_col: str = "order_month"
) -> DataFrame:
    """Publish by month. Rebalancing avoids small files and, unlike repartitioning, handles skew."""
    return publish_table(df.hint("rebalance", month_col), path, [month_col])
