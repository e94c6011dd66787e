"""Audit jobs for a shop's tables, ledger and feeds.

Jobs use the ledger committed to ``archive`` or ``output``, falling back to the shop's own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.audits.archive import feed_soundness, file_findings
from orderloom.audits.ledger import (
    find_orders_changed_after_export,
    find_ledger_inconsistencies,
    find_lines_changed_after_export,
)
from orderloom.audits.orders import (
    DELIVERY_COLUMNS,
    find_similar_addresses,
    find_duplicate_orders,
    find_repeatedly_opened_orders,
    validate_lines,
)
from orderloom.audits.reconciliation import (
    reconcile_feeds,
    reconcile_shipping,
    reconcile_totals,
)
from orderloom.audits.store import (
    find_broken_references,
    find_sku_collisions,
    profile_meta_keys,
    find_duplicate_attributes,
)
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import materialize, resolve_output_dir
from orderloom.export.extracts import pending_feeds, write_edition
from orderloom.plans.lines import pending_order_lines
from orderloom.plans.statuses import recorded_while_unpaid
from orderloom.profiles import US, StoreProfile
from orderloom.sources.archive import Archive, read_current_store
from orderloom.sources.store import read_store
from orderloom.sources.versioned import publish_table


def store_integrity_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish source rows that the export would drop or misread due to broken references."""
    findings = find_broken_references(read_store(spark, source))
    return publish_table(
        findings, resolve_output_dir(spark, output) / "integrity_findings"
    )


def meta_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate attributes and flag those whose first and last values differ."""
    return find_duplicate_attributes(read_store(spark, source))


def meta_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every meta key to detect new, missing or incorrectly typed attributes."""
    return profile_meta_keys(read_store(spark, source))


def sku_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find distinct SKUs that map to the same US warehouse code."""
    return find_sku_collisions(read_store(spark, source))


def ledger_audit(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Find ledger entries inconsistent with the orders, each other or their own counters."""
    return find_ledger_inconsistencies(
        read_current_store(spark, source, archive, profile), profile
    )


def orders_recorded_unpaid(spark: SparkSession, source: str) -> DataFrame:
    """Find paid orders that never shipped because they were recorded while still unpaid."""
    return recorded_while_unpaid(read_store(spark, source))


def orders_changed_after_export(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Find recorded orders with edits, cancellations or refunds, which no feed reports."""
    return find_orders_changed_after_export(
        read_current_store(spark, source, archive, profile)
    )


def changed_order_lines(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """List the current lines of orders that changed after export, so they can be corrected."""
    return find_lines_changed_after_export(
        read_current_store(spark, source, archive, profile)
    )


def pending_line_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Publish paid pending lines, partitioned into accepted and quarantined (with reasons)."""
    store = read_current_store(spark, source, output, profile)
    lines = pending_order_lines(
        store, profile, profile.goods_statuses, DELIVERY_COLUMNS
    )
    validated = validate_lines(materialize(lines))
    verdict = F.when(F.col("quarantined"), "quarantined").otherwise("accepted")
    output_dir = resolve_output_dir(spark, output) / "validated_lines"
    published = publish_table(
        validated.withColumn("verdict", verdict), output_dir, ["verdict"]
    )
    return published.select("order_item_id", "order_id", "reasons", "quarantined")


def interleaved_orders(
    spark: SparkSession,
    source: str,
    archive: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Find pending orders where legacy rules would duplicate payment, commission or packaging."""
    return find_repeatedly_opened_orders(
        read_current_store(spark, source, archive, profile), profile
    )


def misstated_shipping(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose shipping lines in the feeds do not sum to their shipping costs."""
    return reconcile_shipping(read_store(spark, source))


def double_submitted_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find paid orders that were probably submitted twice at checkout."""
    return find_duplicate_orders(read_store(spark, source))


def ship_address_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicate delivery addresses, so that shipping labels can be corrected."""
    return find_similar_addresses(read_store(spark, source))


def order_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare each order's stored total with the sum of its lines, shipping and tax."""
    return reconcile_totals(read_store(spark, source))


def feed_reconciliation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pending US feeds, read them back and reconcile goods against payments."""
    extract_dir = Archive(resolve_output_dir(spark, output), US).extract_folder(
        "pending"
    )
    feeds = pending_feeds(read_current_store(spark, source, output), US)
    return reconcile_feeds(write_edition(feeds, US, extract_dir), US)


def verify_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Verify an archive's feeds against their manifests and publish a list of failing files."""
    findings = file_findings(Location(spark, source))
    publish_table(
        findings.dropna(subset="finding"),
        resolve_output_dir(spark, output) / "damaged_files",
    )
    return feed_soundness(findings)
