"""An incrementally maintained table of pending lines.

Whether a line is pending depends on its order's header, items and ledger rows, on the product each
item references, and on whether that product's SKU marks a subscription. The shop's replica provides
change data capture for these rows, and the backlog captures ledger changes itself in the same way.
It then recomputes the affected orders and diffs them against their stored lines.

A SKU that gains or loses the subscription marker affects its product's lines in orders of any age.
Only this case requires a full scan of the item attributes, and only matching rows are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, fields, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import Workspace, workspace
from orderloom.functions.skus import marks_subscription
from orderloom.functions.text import as_id
from orderloom.operators.joins import IdFilter
from orderloom.plans.excerpts import LINK_KEYS, item_excerpt
from orderloom.plans.items import ITEM_KEYS, exportable_items
from orderloom.plans.orders import is_paid, order_headers
from orderloom.plans.pending import MIN_LINES, PAYMENT_LINE, line_types, pending_lines
from orderloom.sources.archive import Archive
from orderloom.sources.capture import (
    TableCopy,
    get_old_and_new_rows,
    is_in_unprocessed_file,
    read_changes,
    diff_rows,
    with_changes,
)
from orderloom.sources.journal import Journal
from orderloom.sources.ranged import RangedRows
from orderloom.sources.replica import Replica
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.snapshot import refresh_replica
from orderloom.sources.store import SKU_KEY, Store, read_replica_store

LINE_SCHEMA = (
    "order_item_id bigint, order_id bigint, order_date timestamp_ntz, status string, "
    "order_type string, variation_id string, payment_flag string"
)


@dataclass(frozen=True)
class BacklogState:
    """The state of the backlog in ``folder`` after one update step.

    Attributes:
        version: The shop replica version that this state reflects.
        ledger: Metadata for the backlog's copy of the ledger.
        files: The manifest of the lines table's key ranges.
        records: The number of product and shipping items in the whole shop, pending or not.
        orphans: The number of those items that have no order.
        changes: The folder containing this step's change records.
    """

    folder: Location
    replica: Replica
    version: int | None = None
    ledger: dict = field(default_factory=dict)
    files: Sequence = ()
    records: int = 0
    orphans: int = 0
    changes: str | None = None

    @property
    def table(self) -> RangedRows:
        """The pending lines, sorted by order."""
        table = RangedRows(
            self.folder / "lines", LINE_SCHEMA, ["order_id", "order_item_id"]
        )
        return table.with_files(self.files)

    @property
    def ledger_copy(self) -> TableCopy:
        """The ledger snapshot used to determine which lines are pending."""
        return TableCopy(self.folder / "ledger", "ledger", **self.ledger)

    def store(self) -> Store:
        """Return the shop and ledger snapshot that this state was computed from."""
        return read_replica_store(self.replica, self.version).replace(
            ledger=self.ledger_copy.table
        )

    def orders(self) -> DataFrame:
        """Return one row per order with pending lines, using the ``pending_orders`` schema."""
        return self.table.rows.groupBy("order_id", "order_date", "status").agg(
            line_types().alias("line_types"),
            F.count("*").alias("line_count"),
            F.min("order_item_id").alias("first_line"),
        )

    def counts(self, min_lines: int = MIN_LINES) -> DataFrame:
        """Return the same metrics as ``run_counts`` without reading the shop."""
        record_count, orphan_count = (
            F.lit(n).cast("bigint") for n in (self.records, self.orphans)
        )
        return self.table.rows.agg(
            record_count.alias("records_found"),
            orphan_count.alias("orphan_lines"),
            (record_count - orphan_count - F.count("*")).alias("lines_recorded"),
            F.count("*").alias("lines_pending"),
            F.count_if(F.col("payment_flag") == PAYMENT_LINE).alias("orders_pending"),
            F.count_if(is_paid()).alias("lines_paid"),
            (F.count("*") >= min_lines).alias("would_run"),
        )

    def altered_lines(self) -> DataFrame:
        """Return this step's changed lines with their ``action``. Deletes show the old values."""
        changes = read_changes(
            self.folder, [self.changes] if self.changes else [], LINE_SCHEMA
        )
        line = F.coalesce("new", "old").dropFields("order_item_id").alias("line")
        lines = changes.select(F.col("row_id").alias("order_item_id"), "action", line)
        return lines.select("order_item_id", "action", "line.*")


@dataclass(frozen=True)
class Backlog:
    """The backlog in ``folder``. It tracks a shop ``replica`` that other jobs may also refresh."""

    folder: Location
    replica: Replica

    @classmethod
    def of(cls, archive: Archive) -> "Backlog":
        """Return the backlog in a store's archive."""
        return cls(archive.backlog_folder, archive.replica)

    @property
    def steps(self) -> Journal:
        """The journal, with one entry per update that found changes in the shop or ledger."""
        return Journal(self.folder / "steps")

    def state(self, step: int = -1) -> BacklogState:
        """Return the state after the given step, which defaults to the latest."""
        return BacklogState(self.folder, self.replica, **self.steps[step]["state"])

    def update(self, store: Store) -> BacklogState:
        """Refresh the replica from a store and sync the backlog with the store's pending lines.

        A step is committed only once it is fully recorded. If the shop and ledger are unchanged
        since the last step, nothing is written and the returned state has no changed lines.
        """
        step_number = len(self.steps)
        previous = (
            self.state(step_number - 1)
            if step_number
            else BacklogState(self.folder, self.replica)
        )
        with workspace(store.spark) as work:
            sync_shop = partial(refresh_replica, self.replica, store)
            sync_ledger = partial(_refresh_ledger, previous.ledger_copy, store, work)
            version, ledger = run_in_parallel(store.spark, sync_shop, sync_ledger)
            if version == previous.version and not ledger:
                return replace(previous, changes=None)
            target = replace(
                previous,
                version=version,
                ledger=ledger.record() if ledger else previous.ledger,
            )
            state = _reworked(previous, target, work)
        state_dict = {
            state_field.name: getattr(state, state_field.name)
            for state_field in fields(state)[2:]
        }
        self.steps.append(step_number, "updated", {"state": state_dict})
        return state


def _refresh_ledger(copy: TableCopy, store: Store, work: Workspace) -> TableCopy | None:
    ledger = store.stored("ledger")
    store.check(["ledger"], is_in_unprocessed_file(copy))
    return copy.refreshed(ledger, work)


def _reworked(
    previous: BacklogState, target: BacklogState, work: Workspace
) -> BacklogState:
    """Recompute the lines and totals of ``target`` to match its shop and ledger."""
    shop = target.store()
    changes_dir = target.folder.fresh("changes")
    if previous.version is None:
        old_lines, subset, stores_by_sign = (
            previous.table.rows.limit(0),
            shop,
            {1: shop},
        )
    else:
        orders = _find_affected_orders(previous, target)
        old_lines = orders.without_strangers(
            previous.table.near("order_id", orders), "order_id"
        )
        subset = item_excerpt(shop, orders, work.keep, LINK_KEYS)
        stores_by_sign = {
            -1: _filter_posts_and_items(previous.store(), orders),
            1: _filter_posts_and_items(shop, orders),
        }

    def update_lines() -> RangedRows:
        diff_rows(old_lines, pending_lines(subset), "order_item_id").write.parquet(
            changes_dir.path
        )
        changes = read_changes(target.folder, [changes_dir.name], LINE_SCHEMA)
        return with_changes(previous.table, changes, "order_item_id")

    lines, (record_delta, orphan_delta) = run_in_parallel(
        shop.spark, update_lines, partial(_line_totals, stores_by_sign)
    )
    totals = {
        "records": previous.records + record_delta,
        "orphans": previous.orphans + orphan_delta,
    }
    return replace(target, files=lines.files, changes=changes_dir.name, **totals)


def _find_affected_orders(previous: BacklogState, target: BacklogState) -> IdFilter:
    """Find the orders whose lines may be affected by shop or ledger changes between two states."""
    versions = range(previous.version + 1, target.version + 1)
    orders = []
    if versions:
        shop_changes = Store(
            target.folder.spark,
            lambda name: get_old_and_new_rows(target.replica.changes(name, versions)),
        )
        orders += _find_changed_orders(previous.store(), target.store(), shop_changes)
    if (ledger := target.ledger_copy).changes != previous.ledger_copy.changes:
        ledger_changes = read_changes(
            ledger.folder, [ledger.changes], SCHEMAS["ledger"]
        )
        orders.append(ledger_changes.select("row_id"))
    order_ids = reduce(DataFrame.union, orders).toDF("order_id").distinct()
    return IdFilter.stored(order_ids, "order_id")[1].with_gaps()


def _find_changed_orders(
    old_store: Store, new_store: Store, changes: Store
) -> list[DataFrame]:
    """Find the affected order ids. ``changes`` has the old and new version of each changed row."""
    links = changes.order_itemmeta.where(F.col("meta_key").isin(*LINK_KEYS))
    if (
        product_ids := _products_with_changed_type(old_store, new_store, changes)
    ).count:
        product_links = new_store.order_itemmeta.where(
            F.col("meta_key") == ITEM_KEYS["product_id"]
        )
        links = links.union(
            product_links.where(product_ids.may_hold(as_id("meta_value")))
        )
    _, item_ids = IdFilter.stored(
        links.select("order_item_id").distinct(), "order_item_id"
    )
    relinked_items = new_store.stored("order_items").near(
        "order_item_id", item_ids.with_gaps()
    )
    affected_dfs = (order_headers(changes), exportable_items(changes), relinked_items)
    return [df.select("order_id") for df in affected_dfs]


def _products_with_changed_type(
    old_store: Store, new_store: Store, changes: Store
) -> IdFilter:
    """Find the posts whose first SKU gained or lost the subscription marker."""
    sku_changes = changes.postmeta.where(F.col("meta_key") == SKU_KEY)
    _, post_ids = IdFilter.stored(sku_changes.select("post_id"), "post_id")
    if not post_ids.count:
        return post_ids
    post_ids = post_ids.with_gaps()
    subscription_skus = (
        old_store.skus_near(post_ids)
        .union(new_store.skus_near(post_ids))
        .where(marks_subscription("sku"))
    )
    return IdFilter.stored(
        subscription_skus.groupBy("post_id").count().where("count = 1"), "post_id"
    )[1]


def _filter_posts_and_items(store: Store, orders: IdFilter) -> Store:
    """Filter the store's posts and items by the given order ids."""
    items = orders.without_strangers(store.near("order_items", orders), "order_id")
    return store.replace(posts=store.near("posts", orders), order_items=items)


def _line_totals(stores: dict[int, Store]) -> list[int]:
    """Sum the exportable and orphan item counts across stores, weighted by each store's sign."""
    order_counts = [
        exportable_items(store)
        .groupBy("order_id")
        .agg((sign * F.count("*")).alias("lines"))
        .join(order_headers(store), "order_id", "left")
        for sign, store in stores.items()
    ]
    orphan_count = F.when(F.isnull("status"), F.col("lines"))
    totals = (
        reduce(DataFrame.union, order_counts)
        .agg(F.sum("lines"), F.sum(orphan_count))
        .first()
    )
    return [total or 0 for total in totals]
