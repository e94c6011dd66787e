"""Run an export in three steps, each of which is safe to retry.

1. ``prepare_run`` computes the feeds and ledger changes from one materialized set of lines, writes
   them to its own working directory, and saves the run report last. A run interrupted before the
   report is saved restarts from scratch.
2. ``publish_run`` moves the feed files to the directory that downstream consumers read.
3. The ledger changes are committed as a single version, labelled with the run name.

A run with a report but no ledger version was interrupted. The next run first recovers it from its
working files, so no line is lost or duplicated, even if the source data has changed since.
"""

import logging
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from enum import StrEnum
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import materialize, measured, workspace
from orderloom.ledger.recording import (
    LedgerScope,
    commit_changes,
    compute_ledger_changes,
    filter_recordable_lines,
)
from orderloom.ledger.state import StoredLedger
from orderloom.ledger.subscriptions import build_line_instalments
from orderloom.operators.joins import IdFilter, id_stats
from orderloom.plans.backlog import Backlog, BacklogState
from orderloom.plans.boundaries import flag_adjacent_lines, flag_first_lines
from orderloom.plans.excerpts import (
    MAX_SUBSET_FRACTION,
    extend_item_subset,
    item_excerpt,
    restrict_to_orders,
)
from orderloom.plans.feeds import (
    FEED_BUILDERS,
    build_feeds,
    feed_columns,
    mask_unexported_lines,
)
from orderloom.plans.items import exportable_items, item_types
from orderloom.plans.lines import sized_order_lines
from orderloom.plans.pending import MIN_LINES, pending_orders, with_stored_skus
from orderloom.profiles import StoreProfile
from orderloom.sources.archive import Archive, RunFiles, RunReport, format_run_timestamp
from orderloom.sources.feed_files import (
    OrderedFeeds,
    stage_feeds,
    in_item_order,
    decode_path,
    publish_feeds,
)
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.store import Store

log = logging.getLogger(__name__)

INSTALMENT_SCHEMA = "order_id bigint, order_item_id bigint, months int, bonus int"
# Line columns required by the ledger, in addition to the IDs and status.
RECORDED_COLUMNS = ("order_type", "variation_id")


class OrderBoundary(StrEnum):
    """Where an order starts: at its first line, or wherever the order ID changes between lines."""

    ORDER = "order"
    ADJACENT = "adjacent"


@dataclass(frozen=True)
class ExportRules:
    """Store-independent export options."""

    boundary: OrderBoundary = OrderBoundary.ORDER
    ledger_scope: LedgerScope = LedgerScope.EXPORTED
    min_lines: int = MIN_LINES


STANDARD_RULES = ExportRules()
# Reproduces the legacy row-by-row exporter, for side-by-side comparison during a migration.
LEGACY_RULES = ExportRules(OrderBoundary.ADJACENT, LedgerScope.ALL)


def run_export(
    profile: StoreProfile,
    store: Store,
    output: str,
    run_time: datetime,
    rules: ExportRules = STANDARD_RULES,
    *,
    run: str | None = None,
    orders: DataFrame | None = None,
    incremental: bool = False,
) -> RunReport:
    """Export a store's pending lines and update the ledger. Rerunning a completed run is a no-op.

    Args:
        profile: The store's settings.
        store: The store's tables. Its ledger is only used until the archive has its own.
        output: The archive directory.
        run_time: The shop's wall-clock time, written to new ledger rows.
        rules: Store-independent export options.
        run: The run name. Defaults to the formatted ``run_time``.
        orders: A materialized DataFrame of ``order_id`` values to restrict the run to.
        incremental: Whether to refresh the archive's persisted backlog and replica and read orders
            from them. Produces the same result as a full run. Ignored if ``orders`` is given.
    """
    archive = Archive(Location(store.spark, output), profile)
    ledger = StoredLedger(archive, store)
    run_count = recover_uncommitted_run(archive, ledger)
    run = run or format_run_timestamp(run_time)
    if archive.has_run(run):
        return archive.report(run)
    store = store.replace(ledger=ledger.state())
    backlog_state = None
    is_subset = orders is not None
    with workspace(store.spark) as scratch:
        if is_subset:
            store = item_excerpt(store, IdFilter.of(orders, "order_id"), scratch.keep)
        elif incremental:
            backlog_state = Backlog.of(archive).update(store)
            store = backlog_state.store()
        report = prepare_run(
            archive, store, run, run_count, run_time, rules, backlog_state, is_subset
        )
    recover_uncommitted_run(archive, ledger)
    return report


def recover_uncommitted_run(archive: Archive, ledger: StoredLedger) -> int:
    """Publish and commit the latest run if it is not in the ledger, and return the run count."""
    run_count = len(archive.journal)
    if run_count and not ledger.table.has(
        run := archive.journal[run_count - 1]["label"]
    ):
        publish_run(archive, run)
        commit_changes(ledger, read_ledger_changes(archive, run), run)
    return run_count


def prepare_run(
    archive: Archive,
    store: Store,
    run: str,
    run_count: int,
    run_time: datetime,
    rules: ExportRules = STANDARD_RULES,
    backlog_state: BacklogState | None = None,
    is_subset: bool = False,
) -> RunReport:
    """Stage a run without publishing it. Writes nothing if too few lines are pending.

    The store's ledger must contain the archive's first ``run_count`` runs. Fails if another run is
    prepared concurrently, since both could send the same lines. If ``backlog_state`` is given, only
    rows for pending orders are read. ``is_subset`` indicates that the store comes from
    ``item_excerpt``, in which case addresses and customers are only fetched for exported orders.
    """
    if not (backlog_state or is_subset):
        store = with_stored_skus(store)
    profile = archive.profile
    is_in_scope = _is_in_scope(archive.profile, rules)
    metrics = [F.sum("line_count"), F.sum(F.when(is_in_scope, F.col("line_count")))]
    metrics += id_stats(F.when(is_in_scope, F.col("order_id")))
    if backlog_state:
        pending = backlog_state.orders()
    else:
        pending = pending_orders(store, None if is_subset else item_types(store))
    (backlog, (lines_pending, lines_in_scope, *order_id_stats)), records_found = (
        run_in_parallel(
            store.spark,
            partial(measured, pending, *metrics),
            lambda: (
                backlog_state.records
                if backlog_state
                else exportable_items(store).count()
            ),
        )
    )
    report = RunReport(run, records_found, lines_pending or 0)
    log.info("%s %s: %d records found, %d pending", profile.code, *astuple(report)[:3])
    if report.lines_pending < rules.min_lines:
        store.check()
        return report

    report = replace(report, work=f"{run}-{uuid4().hex}")
    id_filter = IdFilter.known(backlog.where(is_in_scope), "order_id", *order_id_stats)
    line_count = lines_in_scope or 0
    fraction = line_count / max(records_found, 1)
    if backlog_state and fraction >= MAX_SUBSET_FRACTION:
        store = with_stored_skus(store)
    with workspace(store.spark) as scratch:
        if is_subset:
            subset = extend_item_subset(store, id_filter, scratch.keep)
        else:
            subset = restrict_to_orders(store, id_filter, fraction, scratch.keep)
        _write_run(
            subset,
            profile,
            backlog,
            line_count,
            archive.files_of(report),
            run_time,
            rules,
        )
    archive.save_report(report, run_count)
    return report


def _write_run(
    store: Store,
    profile: StoreProfile,
    backlog: DataFrame,
    line_count: int,
    files: RunFiles,
    run_time: datetime,
    rules: ExportRules,
) -> None:
    orders_in_scope = backlog.where(_is_in_scope(profile, rules))
    columns = [*feed_columns(profile, FEED_BUILDERS), *RECORDED_COLUMNS]
    lines = sized_order_lines(store, profile, orders_in_scope, columns)
    if rules.boundary != OrderBoundary.ADJACENT:
        if profile.exported_statuses != profile.goods_statuses:
            lines = mask_unexported_lines(lines, profile, RECORDED_COLUMNS)
        lines = in_item_order(lines, line_count)
    lines, _ = run_in_parallel(store.spark, partial(materialize, lines), store.check)

    def write_feeds() -> None:
        if rules.boundary == OrderBoundary.ADJACENT:
            flagged_lines = materialize(flag_adjacent_lines(lines, profile, line_count))
        else:
            flagged_lines = flag_first_lines(lines)
        stage_feeds(
            OrderedFeeds(build_feeds(flagged_lines, profile)), profile, files.draft
        )

    def write_changes() -> None:
        scope = rules.ledger_scope
        recordable_lines = filter_recordable_lines(lines, profile, scope)
        build_line_instalments(recordable_lines, store).write.parquet(
            files.instalments.path
        )
        instalments = store.spark.read.schema(INSTALMENT_SCHEMA).parquet(
            files.instalments.path
        )
        changes = compute_ledger_changes(
            recordable_lines, instalments, store.ledger, profile, run_time, scope
        )
        changes.write.parquet(files.changes.path)

    run_in_parallel(
        store.spark,
        write_feeds,
        write_changes,
        lambda: backlog.write.parquet(files.backlog.path),
    )


def publish_run(archive: Archive, run: str) -> None:
    """Publish a prepared run's staged feeds to downstream consumers."""
    publish_feeds(
        archive.files_of(archive.report(run)).draft, archive.feeds_folder(run)
    )


def read_backlog(archive: Archive, run: str) -> DataFrame:
    """Read ``order_id`` and ``status`` for the orders that were pending when a run was prepared."""
    backlog = archive.files_of(archive.report(run)).backlog
    return backlog.spark.read.schema("order_id bigint, status string").parquet(
        backlog.path
    )


def read_ledger_changes(archive: Archive, *runs: str) -> DataFrame:
    """Read the ledger changes for the given prepared runs."""
    paths = [archive.files_of(archive.report(run)).changes.path for run in runs]
    return archive.output.spark.read.schema(
        f"{SCHEMAS['ledger']}, action string"
    ).parquet(*paths)


def read_instalments(archive: Archive, *runs: str) -> DataFrame:
    """Read the subscription lines recorded by prepared runs, with their terms as of each run.

    ``run_number`` is the run's zero-based index in ``runs``. All runs are read in a single scan.
    """
    spark = archive.output.spark
    reports = [archive.report(run) for run in runs]
    paths = [archive.files_of(report).instalments.path for report in reports]
    lines = spark.read.schema(INSTALMENT_SCHEMA).parquet(*paths)
    work_dir = F.element_at(F.split(decode_path("_metadata.file_path"), "/"), -3).alias(
        "work"
    )
    run_dirs = F.lit([report.work for report in reports]).cast("array<string>")
    run_numbers = spark.tvf.posexplode(run_dirs).toDF("run_number", "work")
    return lines.select("*", work_dir).join(run_numbers, "work").drop("work")


def _is_in_scope(profile: StoreProfile, rules: ExportRules) -> Column:
    """Match orders to process. Unpaid orders accumulate forever, so skip them if rules allow."""
    if (
        rules.boundary == OrderBoundary.ADJACENT
        or rules.ledger_scope == LedgerScope.ALL
    ):
        return F.lit(True)
    return F.col("status").isin(*profile.exported_statuses)
