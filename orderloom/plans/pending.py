"""Orders and lines pending export.

The ledger tracks exports per order and line type rather than per line. Lines are therefore
aggregated to one row per order, or per order and type, before the ledger join, so only the ids and
types of historical lines are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.operators.joins import broadcast_if_small
from orderloom.plans.items import LINE_TYPES, exportable_items, typed_items, with_order
from orderloom.plans.orders import is_paid, order_headers
from orderloom.sources.schemas import LEDGER_KEY
from orderloom.sources.store import Store

# Minimum number of pending lines required to run an export.
MIN_LINES = 2

PAYMENT_LINE = "P"
OTHER_LINE = "NP"


def payment_flag(is_payment_line: Column) -> Column:
    """Return ``P`` for the line that represents its order in the payments feed, else ``NP``."""
    return F.when(is_payment_line, PAYMENT_LINE).otherwise(OTHER_LINE)


def is_processed() -> Column:
    """Return whether a ledger row marks its lines as exported."""
    return F.col("processed") == 1


def line_types() -> Column:
    """Aggregate a group's line types into an array, with nulls for absent types."""
    return F.array(
        *[F.when(F.bool_or(F.col("order_type") == name), name) for name in LINE_TYPES]
    )


def line_groups(items: DataFrame) -> DataFrame:
    """Aggregate typed items to ``line_count`` and ``first_line`` per order id and line type."""
    return items.groupBy(*LEDGER_KEY).agg(
        F.count("*").alias("line_count"), F.min("order_item_id").alias("first_line")
    )


def pending_groups(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the line groups with no processed ledger row, including those without an order."""
    return (
        _with_recorded_flag(line_groups(items), ledger)
        .where(F.isnull("recorded"))
        .drop("recorded")
    )


def pending_orders(store: Store, items: DataFrame | None = None) -> DataFrame:
    """Return the backlog: one row per order with pending lines, regardless of status.

    Each row has the order header plus the pending lines' ``line_types``, ``line_count`` and
    ``first_line``. Pass ``items`` to reuse the store's typed items if already computed.
    """
    items = typed_items(store) if items is None else items
    type_stats = items.groupBy("order_id").agg(*map(_line_type_stats, LINE_TYPES))
    exported = (
        store.ledger.where(is_processed())
        .groupBy("order_id")
        .agg(line_types().alias("sent"))
    )
    pending_stats = {
        name: F.when(F.isnull(F.col("sent")[index]), F.col(name))
        for index, name in enumerate(LINE_TYPES)
    }
    counts = {
        name: F.coalesce(stats["lines"], F.lit(0))
        for name, stats in pending_stats.items()
    }
    summary = type_stats.join(exported, "order_id", "left").select(
        "order_id",
        F.array(*[F.when(count > 0, name) for name, count in counts.items()]).alias(
            "line_types"
        ),
        sum(counts.values()).alias("line_count"),
        F.least(*[stats["first"] for stats in pending_stats.values()]).alias(
            "first_line"
        ),
    )
    return order_headers(store).join(summary.where(F.col("line_count") > 0), "order_id")


def whole_orders(store: Store) -> DataFrame:
    """Return the backlog as if the ledger were empty, without classifying lines by type."""
    summary = (
        exportable_items(store)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"), F.min("order_item_id").alias("first_line")
        )
    )
    orders = order_headers(store).withColumn("line_types", F.lit(list(LINE_TYPES)))
    return orders.join(summary, "order_id")


def join_backlog_items(
    backlog: DataFrame, items: DataFrame, store: Store, salted: bool = True
) -> DataFrame:
    """Join typed items to the backlog, keep the pending ones and add ``payment_flag``.

    ``salted`` distributes skewed orders across tasks, at the cost of an extra backlog shuffle.
    """
    lines = (
        with_order(items, backlog, store) if salted else items.join(backlog, "order_id")
    )
    pending = lines.where(F.array_contains("line_types", F.col("order_type")))
    flag = payment_flag(F.col("order_item_id") == F.col("first_line"))
    return pending.withColumn("payment_flag", flag).drop(
        "line_types", "line_count", "first_line"
    )


def pending_lines(store: Store) -> DataFrame:
    """Return one narrow row per pending line."""
    items = typed_items(store, "variation_id")
    items = stage(items.select("order_item_id", *LEDGER_KEY, "variation_id"))
    return join_backlog_items(pending_orders(store, items), items, store).select(
        *("order_item_id", "order_id", "order_date", "status"),
        *("order_type", "variation_id", "payment_flag"),
    )


def run_counts(store: Store, min_lines: int = MIN_LINES) -> DataFrame:
    """Return one row with dry-run export counts and whether the export would run."""
    groups = _with_recorded_flag(line_groups(typed_items(store)), store.ledger)
    groups = groups.join(order_headers(store), "order_id", "left")
    has_order = F.col("status").isNotNull()
    is_pending = has_order & F.col("recorded").isNull()

    def count_lines_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("line_count"))), F.lit(0))

    counts = groups.agg(
        count_lines_if(F.lit(True)).alias("records_found"),
        count_lines_if(~has_order).alias("orphan_lines"),
        count_lines_if(has_order & F.col("recorded")).alias("lines_recorded"),
        count_lines_if(is_pending).alias("lines_pending"),
        F.count_distinct(F.when(is_pending, F.col("order_id"))).alias("orders_pending"),
        count_lines_if(is_pending & is_paid()).alias("lines_paid"),
    )
    return counts.withColumn("would_run", F.col("lines_pending") >= min_lines)


def with_stored_skus(store: Store) -> Store:
    """Return the store with its SKU lookup table staged for reuse and broadcast if small."""
    return store.replace(skus=broadcast_if_small(stage(store.skus)))


def _line_type_stats(line_type: str) -> Column:
    """Aggregate one line type into a struct of its count (``lines``) and minimum id (``first``)."""
    item_id = F.when(F.col("order_type") == line_type, F.col("order_item_id"))
    return F.struct(
        F.count(item_id).alias("lines"), F.min(item_id).alias("first")
    ).alias(line_type)


def _with_recorded_flag(groups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``recorded``: true if the group has a processed ledger row, otherwise null.

    Spark would push an anti join below the group aggregation, shuffling all lines of a
    skewed order to one task. An outer join is not pushed down.
    """
    processed_keys = ledger.where(is_processed()).select(*LEDGER_KEY).distinct()
    return groups.join(
        processed_keys.withColumn("recorded", F.lit(True)), LEDGER_KEY, "left"
    )
