"""Apply instalments to subscription counters.

For an order with no prior state, the first instalment opens the subscription with
``months + bonus`` instalments purchased. Each later instalment increments ``processed_qty`` and
decrements ``remaining_qty``. If ``processed_qty`` then equals that instalment's months, its bonus
is also counted as processed and ``remaining_qty`` is set to zero.

Terms may differ between the instalments of one order, so this is an ordered fold. However,
``processed_qty`` only increases: once it exceeds the order's longest term, no bonus can apply and
later instalments only need to be counted. Only instalments up to that horizon are sorted, so the
work per order scales with its term length rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize, measured
from orderloom.ledger.state import COUNTERS
from orderloom.operators.joins import filter_by_keys
from orderloom.operators.sequences import MAX_PUSHED_RANK, SlicedWindow

# Maximum number of instalments per order to fold in one pass.
PAGE_SIZE = 100_000


def apply_instalments(
    instalments: DataFrame,
    states: DataFrame,
    order_by: Sequence[str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute the final counters for each order that has instalments.

    Args:
        instalments: ``order_id``, ``months``, ``bonus`` and the ``order_by`` columns. This
            DataFrame is read twice. Rows with null terms are not counted.
        states: ``order_id`` and the prior counters, with at most one row per order.
        order_by: Columns that sort an order's instalments, without ties.
        page_size: Maximum number of instalments per order to hold in memory.

    Returns:
        ``order_id``, the counters, the ``applied`` count, and an ``is_new`` flag for new state.
    """
    order_horizon = F.least(
        "applied", F.col("longest_term") - F.col("counters.processed")
    )
    progress, (horizon,) = measured(
        _initial_counters(instalments, states, order_by), F.max(order_horizon)
    )
    horizon = max(horizon or 0, 0)
    if horizon <= MAX_PUSHED_RANK:
        return _advance_progress(progress, instalments, order_by, horizon, page_size)

    # Only orders with very long terms need a distributed sort and pagination.
    short_orders = progress.where(order_horizon <= MAX_PUSHED_RANK)
    long_orders = progress.where(order_horizon > MAX_PUSHED_RANK)
    long_instalments = filter_by_keys(instalments, long_orders, ["order_id"])
    return _advance_progress(
        short_orders, instalments, order_by, MAX_PUSHED_RANK, page_size
    ).union(
        _advance_progress(long_orders, long_instalments, order_by, horizon, page_size)
    )


def _advance_progress(
    progress: DataFrame,
    instalments: DataFrame,
    order_by: Sequence[str],
    horizon: int,
    page_size: int,
) -> DataFrame:
    window = SlicedWindow(["order_id"], order_by)
    ranked = window.first_rows(instalments.dropna(subset="months"), horizon, "position")
    for start in range(0, horizon, page_size):
        page = ranked.where(F.col("position").between(start + 1, start + page_size))
        progress = _apply_page(materialize(progress) if start else progress, page)

    beyond_horizon = F.greatest(F.col("applied") - horizon, F.lit(0))
    return progress.select(
        "order_id",
        "order_qty",
        (F.col("counters.processed") + beyond_horizon)
        .cast("int")
        .alias("processed_qty"),
        (F.col("counters.remaining") - beyond_horizon)
        .cast("int")
        .alias("remaining_qty"),
        "applied",
        "is_new",
    )


def _initial_counters(
    instalments: DataFrame, states: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each order's starting counters. A new subscription starts with zero processed."""
    sort_key = F.when(F.col("months").isNotNull(), F.struct(*order_by))
    totals = instalments.groupBy("order_id").agg(
        F.count("months").alias("applied"),
        F.max("months").alias("longest_term"),
        F.min_by(F.col("months") + F.col("bonus"), sort_key).alias("bought"),
    )
    counters = _counters_struct(
        F.coalesce("processed_qty", F.when(F.col("applied") > 0, 0)),
        F.coalesce("remaining_qty", "bought"),
    )
    return totals.join(states.select("order_id", *COUNTERS), "order_id", "left").select(
        "order_id",
        "applied",
        "longest_term",
        F.col("order_qty").isNull().alias("is_new"),
        F.coalesce("order_qty", "bought").alias("order_qty"),
        counters.alias("counters"),
    )


def _apply_page(progress: DataFrame, page: DataFrame) -> DataFrame:
    sorted_instalments = F.sort_array(
        F.collect_list(F.struct("position", "months", "bonus"))
    )
    pages = page.groupBy("order_id").agg(sorted_instalments.alias("page"))
    counters = F.coalesce(
        F.aggregate("page", "counters", _apply_instalment), "counters"
    )
    return (
        progress.join(pages, "order_id", "left")
        .withColumn("counters", counters)
        .drop("page")
    )


def _apply_instalment(counters: Column, instalment: Column) -> Column:
    processed = counters["processed"] + 1
    is_opening = F.col("is_new") & (instalment["position"] == 1)
    completes_term = (processed == instalment["months"]) & ~is_opening
    return F.when(
        completes_term, _counters_struct(processed + instalment["bonus"], F.lit(0))
    ).otherwise(_counters_struct(processed, counters["remaining"] - 1))


def _counters_struct(processed: Column, remaining: Column) -> Column:
    return F.struct(
        processed.cast("bigint").alias("processed"),
        remaining.cast("bigint").alias("remaining"),
    )
