"""Flag the first line of an order, which carries its payment, affiliate amount and packaging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.parties import is_wholesale
from orderloom.operators.sequences import SlicedWindow
from orderloom.plans.items import typed_items
from orderloom.plans.orders import with_attributes, with_role
from orderloom.plans.pending import (
    PAYMENT_LINE,
    join_backlog_items,
    payment_flag,
    pending_orders,
)
from orderloom.profiles import StoreProfile
from orderloom.sources.feed_files import in_item_order
from orderloom.sources.store import Store


def flag_first_lines(lines: DataFrame) -> DataFrame:
    """Set ``shows_affiliate`` once per order, and ``needs_packaging`` if ``user_role`` exists."""
    is_first_line = F.col("payment_flag") == PAYMENT_LINE
    flags = {"shows_affiliate": is_first_line}
    if "user_role" in lines.columns:
        flags["needs_packaging"] = is_first_line & ~is_wholesale("user_role")
    return lines.withColumns(flags)


def flag_adjacent_lines(
    lines: DataFrame, profile: StoreProfile, estimated_count: int
) -> DataFrame:
    """Add all ``adjacent_flags`` to materialized lines and sort them with ``in_item_order``.

    The flags are unioned in as separate rows, so the sort's shuffle co-locates them with their
    lines. ``estimated_count`` is the approximate number of lines.
    """
    flags = adjacent_flags(lines, profile).drop("order_id")
    flags = flags.select("order_item_id", F.struct(*flags.columns[1:]).alias("flags"))
    lines = lines.drop("payment_flag")
    sorted_df = in_item_order(
        lines.unionByName(flags, allowMissingColumns=True), estimated_count
    )
    item_flags = F.max("flags").over(Window.partitionBy("order_item_id"))
    flagged = sorted_df.withColumn("shared", item_flags).where(F.isnull("flags"))
    return flagged.select(*lines.columns, "shared.*")


def pending_adjacent_flags(store: Store, profile: StoreProfile) -> DataFrame:
    """Compute ``adjacent_flags`` for the pending lines, reading only the required columns."""
    backlog = with_role(
        with_attributes(pending_orders(store), store, ["customer_id"]), store
    )
    return adjacent_flags(
        join_backlog_items(backlog, typed_items(store), store), profile
    )


def adjacent_flags(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Flag each line whose order id differs from the previous line's, ordered by item id.

    Each flag is evaluated over its own subset: all lines, goods feed lines, or retail goods feed
    lines. An order whose item ids interleave with another's is flagged more than once.
    """
    in_goods_feeds = F.col("status").isin(*profile.goods_statuses)
    conditions = {
        "is_payment": F.lit(True),
        "shows_affiliate": in_goods_feeds,
        "needs_packaging": in_goods_feeds & ~is_wholesale("user_role"),
    }
    order_id_columns = [
        F.when(condition, F.col("order_id")).alias(name)
        for name, condition in conditions.items()
    ]
    keyed_df = lines.select(
        "order_item_id", "order_id", F.lit(0).alias("everyone"), *order_id_columns
    )

    window = SlicedWindow(["everyone"], ["order_item_id"])
    lag_columns = {f"before_{name}": F.col(name) for name in conditions}
    lagged_df = window.with_latest(window.split(keyed_df), **lag_columns)
    boundary_flags = {
        name: F.isnotnull(name) & ~F.equal_null(name, f"before_{name}")
        for name in conditions
    }
    flags = lagged_df.groupBy("order_item_id", "order_id").agg(
        *[F.bool_or(flag).alias(name) for name, flag in boundary_flags.items()]
    )
    return flags.select(
        "order_item_id",
        "order_id",
        payment_flag(F.col("is_payment")).alias("payment_flag"),
        "shows_affiliate",
        "needs_packaging",
    )
