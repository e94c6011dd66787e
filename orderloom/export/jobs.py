"""Jobs that publish feeds to the ``output`` archive, which defaults to a new one.

Pending lines are determined from the archive's ledger, or from the shop's ledger if the archive
has not committed one yet.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cluster.buckets import default_bucket_count
from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import materialize, resolve_output_dir
from orderloom.defaults import EARLIER_RUN_TIME, RUN_TIME
from orderloom.export import extracts
from orderloom.export.catch_up import catch_up, summarize_catch_up
from orderloom.export.erasure import erase
from orderloom.export.recall import recall_run
from orderloom.export.renewals import close_shipped_subscriptions, run_renewal_cycle
from orderloom.export.run import LEGACY_RULES, STANDARD_RULES, ExportRules, run_export
from orderloom.export.summaries import archive_contents, run_summary
from orderloom.ledger.state import StoredLedger
from orderloom.plans.excerpts import ATTRIBUTE_KEYS
from orderloom.plans.orders import as_of
from orderloom.profiles import (
    CA,
    MERCHANT,
    PAYMENTS,
    PROFILES,
    US,
    WAREHOUSE,
    StoreProfile,
)
from orderloom.sources import snapshot
from orderloom.sources.archive import Archive, read_current_store, format_run_timestamp
from orderloom.sources.bucketed import write_bucketed
from orderloom.sources.feed_files import read_records
from orderloom.sources.legacy_files import import_legacy_feeds
from orderloom.sources.replica import Replica
from orderloom.sources.schemas import DATABASE_TABLES, SHOP_TABLES
from orderloom.sources.store import read_store, get_table_path

HISTORY_RUN_TIMES = (EARLIER_RUN_TIME, RUN_TIME)


def export_run_us(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the US export and count feed records and new ledger rows per pending order."""
    return _run_export_job(spark, source, output, run_time, US, STANDARD_RULES)


def export_run_ca(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the Canadian export and count feed records and new ledger rows per pending order."""
    return _run_export_job(spark, source, output, run_time, CA, STANDARD_RULES)


def export_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Run an export that only processes orders that are pending or changed since the last run."""
    return _run_export_job(
        spark, source, output, run_time, profile, STANDARD_RULES, incremental=True
    )


def export_run_legacy_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the US export with legacy rules, for comparison with the row-by-row exporter."""
    return _run_export_job(spark, source, output, run_time, US, LEGACY_RULES)


def export_run_ca_legacy_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the Canadian export with legacy rules, adding affiliate row counts to the summary."""
    archive = Archive(resolve_output_dir(spark, output), CA)
    run = format_run_timestamp(run_time)
    summary = _run_export_job(
        spark, source, archive.output.path, run_time, CA, LEGACY_RULES
    )
    amounts = summary.select("invoice_no", F.lit("").alias("affiliate_amount"))
    if archive.has_run(run):
        amounts = amounts.union(
            archive.read_feed(MERCHANT, [run]).select(*amounts.columns)
        )
    affiliate_count = F.count_if(F.col("affiliate_amount") != "").alias(
        "affiliate_rows"
    )
    joined = summary.join(
        amounts.groupBy("invoice_no").agg(affiliate_count), "invoice_no"
    )
    return joined.select(*summary.columns[:-1], "affiliate_rows", summary.columns[-1])


def renew_subscriptions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Reopen due subscriptions, run the export, and close the subscriptions it shipped."""
    archive = Archive(resolve_output_dir(spark, output), profile)
    return run_renewal_cycle(archive, read_store(spark, source), run_time)


def close_subscriptions(
    spark: SparkSession, source: str, archive: str, run: str, profile: StoreProfile = US
) -> DataFrame:
    """Mark reopened subscriptions shipped by a run as sent, so they are skipped until next due."""
    run_archive = Archive(Location(spark, archive), profile)
    return close_shipped_subscriptions(
        run_archive, StoredLedger(run_archive, read_store(spark, source)), run
    )


def recall_export(
    spark: SparkSession, source: str, archive: str, run: str, profile: StoreProfile = US
) -> DataFrame:
    """Roll back a published run so its lines are exported again, and return the ledger."""
    run_archive = Archive(Location(spark, archive), profile)
    ledger = StoredLedger(run_archive, read_store(spark, source))
    recall_run(run_archive, ledger, run)
    return ledger.current()


def erase_customers(
    spark: SparkSession,
    source: str,
    archive: str,
    accounts: str,
    profile: StoreProfile = US,
) -> DataFrame:
    """Erase the given accounts' personal data from a replica and the archived feeds."""
    replica = Replica(Location(spark, source))
    if not replica.versions:
        raise ValueError(f"{source} is no replica; refresh_snapshot makes one")
    return erase(
        replica,
        Archive(Location(spark, archive), profile),
        spark.read.parquet(accounts),
    )


def export_catch_up(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
    cut_over: datetime = RUN_TIME,
) -> DataFrame:
    """Publish paid lines missed by the legacy exporter and count them per order."""
    archive = Archive(resolve_output_dir(spark, output), profile).catch_ups
    catch_up(archive, read_store(spark, source), cut_over)
    return summarize_catch_up(archive)


def import_old_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Load a directory of legacy feed files into tables and quarantine invalid records."""
    tables_dir = resolve_output_dir(spark, output) / "old_feeds"
    return import_legacy_feeds(Location(spark, source), profile, tables_dir)


def export_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_times: tuple[datetime, ...] = HISTORY_RUN_TIMES,
) -> DataFrame:
    """Replay both stores' exports at past run times and list the archive by store, run and feed."""
    store = read_store(spark, source)
    output_dir = resolve_output_dir(spark, output)

    def replay_exports(profile: StoreProfile) -> DataFrame:
        for run_time in run_times:
            run_export(profile, as_of(store, run_time), output_dir.path, run_time)
        return archive_contents(Archive(output_dir, profile))

    contents = run_in_parallel(
        spark, *[partial(replay_exports, profile) for profile in PROFILES.values()]
    )
    return reduce(DataFrame.unionByName, contents)


def export_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Backfill the full feed history by month, for a new consumer or to replace a lost archive."""
    output_dir = Archive(resolve_output_dir(spark, output), profile).extract_folder(
        "backfill"
    )
    extracts.backfill(read_store(spark, source), profile, output_dir)
    return extracts.backfill_contents(profile, output_dir)


def store_snapshot_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Validate the shop's tables, write them to a snapshot and return its table statistics."""
    archive = Archive(resolve_output_dir(spark, output), profile)
    store = snapshot.read_validated_store(spark, source)
    output_dir = archive.snapshots_folder
    return snapshot.compute_table_stats(
        snapshot.write_snapshot(store, output_dir / format_run_timestamp(run_time))
    )


def store_snapshot_bucketed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    profile: StoreProfile = US,
) -> DataFrame:
    """Write a bucketed snapshot for shuffle-free pivots and return its table statistics."""
    output_dir = Archive(
        resolve_output_dir(spark, output), profile
    ).snapshots_folder / format_run_timestamp(run_time)
    store = snapshot.read_validated_store(spark, source)
    tables = {name: store.table(name) for name in DATABASE_TABLES}
    write_bucketed(tables, ATTRIBUTE_KEYS, output_dir, default_bucket_count(spark))
    return snapshot.compute_table_stats(read_store(spark, output_dir.path))


def refresh_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Refresh the archive's replica of the shop and return the changed rows.

    The first refresh is a full load and returns no rows. The ledger is copied if the shop has one.
    """
    replica = Archive(resolve_output_dir(spark, output), profile).replica
    has_ledger = Location(spark, get_table_path(source, "ledger")).exists()
    tables = DATABASE_TABLES if has_ledger else SHOP_TABLES
    version_count = len(replica.versions)
    latest_version = snapshot.refresh_replica(
        replica, read_store(spark, source), tables
    )
    return snapshot.read_changed_rows(replica, range(version_count, latest_version + 1))


def warehouse_feed_us(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the US pick list: goods in paid pending orders, plus packaging for retail orders."""
    return _write_single_feed(spark, source, output, US, WAREHOUSE)


def warehouse_feed_ca(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the Canadian pick list: lines of orders in processing, plus a box for retail orders."""
    return _write_single_feed(spark, source, output, CA, WAREHOUSE)


def merchant_feed_us(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the US merchant feed: all paid pending lines, with coupon and affiliate amount."""
    return _write_single_feed(spark, source, output, US, MERCHANT)


def merchant_feed_ca(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the Canadian merchant feed: lines of orders in processing, with their tax code."""
    return _write_single_feed(spark, source, output, CA, MERCHANT)


def payments_feed_us(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the US payments feed: one record per paid pending order."""
    return _write_single_feed(spark, source, output, US, PAYMENTS)


def payments_feed_ca(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the Canadian payments feed: one record per paid pending order, even if completed."""
    return _write_single_feed(spark, source, output, CA, PAYMENTS)


def feed_csv_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile: StoreProfile = US,
) -> DataFrame:
    """Write all three feeds without updating the ledger and return the CSV records as written."""
    output_dir = Archive(resolve_output_dir(spark, output), profile).extract_folder(
        "pending"
    )
    feeds = extracts.pending_feeds(
        read_current_store(spark, source, output, profile), profile
    )
    return read_records(extracts.write_edition(feeds, profile, output_dir))


def _run_export_job(
    spark: SparkSession,
    source: str,
    output: str | None,
    run_time: datetime,
    profile: StoreProfile,
    rules: ExportRules,
    incremental: bool = False,
) -> DataFrame:
    store = read_store(spark, source)
    archive = Archive(resolve_output_dir(spark, output), profile)
    output_path = archive.output.path
    report = run_export(
        profile, store, output_path, run_time, rules, incremental=incremental
    )
    return run_summary(archive, StoredLedger(archive, store), report)


def _write_single_feed(
    spark: SparkSession,
    source: str,
    output: str | None,
    profile: StoreProfile,
    feed: str,
) -> DataFrame:
    output_dir = Archive(resolve_output_dir(spark, output), profile).extract_folder(
        feed
    )
    store = read_current_store(spark, source, output, profile)
    materialize_feed = partial(materialize, extracts.pending_feed(store, profile, feed))
    feed_df, _ = run_in_parallel(spark, materialize_feed, store.check)
    extracts.write_edition({feed: feed_df}, profile, output_dir)
    return feed_df
