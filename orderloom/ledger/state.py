"""Read the ledger and store it as a versioned table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.attributes import last_per_key
from orderloom.plans.items import SUBSCRIPTION
from orderloom.plans.pending import is_processed
from orderloom.sources.archive import Archive
from orderloom.sources.ranged import Edit
from orderloom.sources.schemas import LEDGER_KEY, get_column_types
from orderloom.sources.store import Store
from orderloom.sources.tables import Table

LEDGER_COLUMNS = tuple(get_column_types("ledger"))
# Number of instalments purchased, sent and remaining.
COUNTERS = ("order_qty", "processed_qty", "remaining_qty")
# If an order has several rows with counters, the last one in this sort order is its current state.
STATE_ORDER = ("processed_date", "processed_qty", "remaining_qty", "order_qty")


def has_subscription_state() -> Column:
    """Match subscription rows with all three counters set, regardless of the processed flag."""
    condition = F.col("order_type") == SUBSCRIPTION
    for counter in COUNTERS:
        condition &= F.col(counter).isNotNull()
    return condition


def get_subscription_states(ledger: DataFrame) -> DataFrame:
    """Return the latest counters and ``processed_date`` for each order with subscription state."""
    states = ledger.where(has_subscription_state()).select("order_id", *STATE_ORDER)
    return last_per_key(states, ["order_id"], STATE_ORDER)


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Compact to one row per order and line type, preserving pending status and counters."""
    merged = ledger.groupBy(*LEDGER_KEY).agg(
        F.min(F.struct("processed_date", "invoice_no")).alias("earliest"),
        F.bool_or(is_processed()).cast("int").alias("processed"),
        F.max(F.when(has_subscription_state(), F.struct(*STATE_ORDER))).alias("state"),
        F.count("*").alias("source_rows"),
    )
    return merged.select(
        *LEDGER_KEY,
        "earliest.invoice_no",
        "processed",
        "earliest.processed_date",
        *[f"state.{counter}" for counter in COUNTERS],
        "source_rows",
    )


class StoredLedger:
    """A store's ledger in an archive. Falls back to the source ledger until the first commit."""

    def __init__(self, archive: Archive, store: Store) -> None:
        self.table = archive.ledger
        self._store = store

    @property
    def initial(self) -> Table:
        """The shop's source ledger, opened lazily."""
        return self._store.stored("ledger")

    def state(self) -> Table:
        """Return the current version as a table that supports lookups by order."""
        return self.table.state() if self.table.exists() else self.initial

    def current(self) -> DataFrame:
        """Return the rows of the current version."""
        return self.state().rows

    def state_before(self, label: str) -> Table:
        """Return the ledger snapshot immediately before the version with this label."""
        version = self.table.versions.find(label)
        return self.table.state(version - 1) if version else self.initial

    def before(self, label: str) -> DataFrame:
        """Return the rows of the snapshot immediately before the version with this label."""
        return self.state_before(label).rows

    def after(self, label: str) -> DataFrame:
        """Return the rows of the version with this label."""
        return self.table.read(self.table.versions.find(label))

    def commit(self, edit: Edit, affected: DataFrame, label: str) -> None:
        """Commit ``edit(ledger)``, which may only modify orders in the materialized ``affected``.

        After the first version, only the ranges containing these orders are rewritten. Commits are
        idempotent per label: if another writer has already committed it, this is a no-op.
        """
        version = len(self.table.versions)
        order_ids = affected.select("order_id")
        if self.table.has(label):
            return
        if version:
            self.table.edit(order_ids, edit, label, version)
        else:
            initial_rows = self.initial.rows
            self.table.edit(
                order_ids.union(initial_rows.select("order_id")),
                lambda _: edit(initial_rows),
                label,
                0,
            )
