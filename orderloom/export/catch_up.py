"""Publish paid lines that the legacy row-by-row exporter recorded but never sent.

The legacy exporter missed lines in two ways:

- ``unpaid``: it recorded orders that were still unpaid without sending them.
- ``late``: once a line type was recorded for an order, it skipped later lines of that type. Such
  orders have more lines of the type than ledger rows.

Detection only works on legacy ledger rows, because current runs write one row per type rather than
per line. Anything recorded at or after the cut-over is therefore ignored. Catch-up runs never
modify the ledger; they track the lines they have sent in a separate archive.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize, stage
from orderloom.export.run import publish_run
from orderloom.export.summaries import records_per_order
from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.operators.joins import IdFilter, id_salt, splittable_join, salted_join
from orderloom.operators.sequences import SlicedWindow
from orderloom.plans.boundaries import flag_first_lines
from orderloom.plans.excerpts import only_orders
from orderloom.plans.feeds import (
    FEED_BUILDERS,
    build_feeds,
    feed_columns,
    payments_feed,
)
from orderloom.plans.items import LINE_TYPES, SUBSCRIPTION, typed_items
from orderloom.plans.lines import order_lines
from orderloom.plans.orders import is_paid, order_headers
from orderloom.plans.pending import is_processed, line_groups
from orderloom.plans.statuses import recorded_while_unpaid
from orderloom.profiles import PAYMENTS
from orderloom.sources.archive import Archive, RunReport
from orderloom.sources.feed_files import stage_feeds
from orderloom.sources.schemas import LEDGER_KEY
from orderloom.sources.store import Store

UNPAID = "unpaid"
LATE = "late"


def find_missed_lines(store: Store, cut_over: datetime) -> DataFrame:
    """Return ``order_item_id``, ``order_id`` and ``cause`` for each missed paid line."""
    items = stage(typed_items(store).select("order_item_id", *LEDGER_KEY))
    ledger_stats = store.ledger.groupBy(*LEDGER_KEY).agg(
        F.count("*").alias("ledger_rows"),
        F.min(F.when(is_processed(), F.col("processed_date"))).alias("sent_at"),
        F.max("processed_date").alias("last_recorded"),
    )
    ledger_stats = ledger_stats.where(
        F.col("last_recorded") < timestamp_ntz_lit(cut_over)
    )
    was_unpaid = F.col("status_then").isNotNull() & (
        F.isnull("paid_at") | (F.col("sent_at") < F.col("paid_at"))
    )
    has_late_lines = (F.col("order_type") != SUBSCRIPTION) & (
        F.col("line_count") > F.col("ledger_rows")
    )
    groups = (
        line_groups(items)
        .join(ledger_stats.dropna(), LEDGER_KEY)
        .join(order_headers(store).where(is_paid()), "order_id")
        .join(recorded_while_unpaid(store), "order_id", "left")
        .withColumn("cause", F.when(was_unpaid, UNPAID).when(has_late_lines, LATE))
        .select(*LEDGER_KEY, "ledger_rows", "cause")
    )
    window = SlicedWindow(LEDGER_KEY, ["order_item_id"])
    lines = salted_join(items, groups.dropna(), LEDGER_KEY, id_salt("order_item_id"))
    numbered_lines = window.with_number(window.split(lines), "position")
    is_missed = (F.col("cause") == UNPAID) | (F.col("position") > F.col("ledger_rows"))
    return numbered_lines.where(is_missed).select("order_item_id", "order_id", "cause")


def catch_up(archive: Archive, store: Store, cut_over: datetime) -> None:
    """Publish missed lines not already sent by a previous catch-up run in this archive.

    ``cut_over`` is the time of the first run that replaced the legacy exporter. Only orders missed
    as ``unpaid`` get a payment record, since they are the only ones that never had one.
    """
    run_count = len(archive.journal)
    if run_count:
        publish_run(archive, archive.journal[run_count - 1]["label"])
    recovered = read_recovered_lines(archive)
    missed = materialize(
        find_missed_lines(store, cut_over).join(recovered, "order_item_id", "left_anti")
    )
    missed_count = missed.count()
    if run_count and not missed_count:
        return

    report = RunReport(
        f"{run_count + 1:06d}", missed_count, missed_count, work=uuid4().hex
    )
    files = archive.files_of(report)
    feeds = _build_catch_up_feeds(archive, store, missed, recovered)
    store.check()
    missed.write.parquet(files.backlog.path)
    stage_feeds(feeds, archive.profile, files.draft)
    archive.save_report(report, run_count)
    publish_run(archive, report.run)


def read_recovered_lines(archive: Archive) -> DataFrame:
    """Read the lines already sent by the archive's catch-up runs, with their ``cause``."""
    paths = [
        archive.files_of(archive.report(run)).backlog.path for run in archive.runs()
    ]
    reader = archive.output.spark.read.schema(
        "order_item_id bigint, order_id bigint, cause string"
    )
    return reader.parquet(*paths)


def summarize_catch_up(archive: Archive) -> DataFrame:
    """Count each order's recovered lines by cause, along with its published feed records."""
    cause_counts = [
        F.count_if(F.col("cause") == name).alias(f"{name}_lines")
        for name in (UNPAID, LATE)
    ]
    record_counts = records_per_order(archive, archive.published_runs()).drop(
        "invoice_no"
    )
    line_counts = read_recovered_lines(archive).groupBy("order_id").agg(*cause_counts)
    return line_counts.join(record_counts, "order_id", "left").fillna(0)


def _build_catch_up_feeds(
    archive: Archive, store: Store, missed: DataFrame, recovered: DataFrame
) -> dict[str, DataFrame]:
    def get_unpaid_order_ids(lines: DataFrame) -> DataFrame:
        return lines.where(F.col("cause") == UNPAID).select("order_id").distinct()

    profile = archive.profile
    orders = missed.groupBy("order_id").agg(
        F.lit(list(LINE_TYPES)).alias("line_types"),
        F.min("order_item_id").alias("first_line"),
    )
    backlog, id_filter = IdFilter.stored(
        order_headers(store).join(orders, "order_id"), "order_id"
    )
    columns = feed_columns(profile, FEED_BUILDERS)
    lines = order_lines(only_orders(store, id_filter), profile, backlog, columns)
    lines = flag_first_lines(
        materialize(lines.join(missed, "order_item_id", "left_semi"))
    )
    payment_order_ids = get_unpaid_order_ids(missed).exceptAll(
        get_unpaid_order_ids(recovered)
    )
    payments = payments_feed(
        splittable_join(lines, payment_order_ids, ["order_id"]), profile
    )
    return build_feeds(lines, profile) | {PAYMENTS: payments}
