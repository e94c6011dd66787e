"""Warehouse picking and inventory planning reports."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import to_calendar_date
from orderloom.functions.money import SUM_TYPE, as_number, decimal_sum
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.plans.boundaries import flag_first_lines
from orderloom.plans.facts import sold_goods
from orderloom.plans.feeds import PICK_COLUMNS, pick_list_rows
from orderloom.plans.lines import pending_order_lines
from orderloom.profiles import StoreProfile
from orderloom.sources.store import Store

TOP_SKUS = 10
MAX_KIT_SIZE = 4
# Minimum support: a kit must appear in this many baskets and in 1/KIT_SUPPORT_DIVISOR of the total.
MIN_KIT_BASKETS = 3
KIT_SUPPORT_DIVISOR = 10_000


def pick_totals(store: Store, profile: StoreProfile) -> DataFrame:
    """Sum the units per SKU in the next warehouse feed, including packaging."""
    columns = ["invoice_no", *PICK_COLUMNS]
    lines = pending_order_lines(store, profile, profile.goods_statuses, columns)
    pick_list = pick_list_rows(flag_first_lines(lines), profile).withColumn(
        "units", as_number("quantity")
    )
    return pick_list.groupBy("warehouse_sku").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("invoice_no").alias("invoices"),
        decimal_sum("units").alias("units"),
        F.count_if(F.isnull("units")).alias("unreadable_rows"),
    )


def rolling_demand(store: Store) -> DataFrame:
    """Sum units per SKU and sale date, with trailing 7-day and 28-day totals."""
    daily = (
        sold_goods(store)
        .dropna(subset="order_date")
        .groupBy("sku", to_calendar_date("order_date").alias("order_day"))
        .agg(decimal_sum("units").alias("units"))
    )
    # Sales are pre-aggregated by day, so popular SKUs do not skew the window.
    sku_window = Window.partitionBy("sku").orderBy(F.unix_date("order_day"))

    def rolling_sum(num_days: int) -> Column:
        return (
            F.sum("units").over(sku_window.rangeBetween(1 - num_days, 0)).cast(SUM_TYPE)
        )

    return daily.withColumns({"units_7d": rolling_sum(7), "units_28d": rolling_sum(28)})


def best_sellers_by_state(store: Store, top_n: int = TOP_SKUS) -> DataFrame:
    """Return the top SKUs by units shipped per destination, breaking ties by ascending SKU."""
    destination_cols = ["ship_country", "ship_state"]
    totals = (
        sold_goods(store, *destination_cols)
        .groupBy(*destination_cols, "sku")
        .agg(
            decimal_sum("units").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    # Spark also applies the rank limit before the shuffle.
    rank_window = Window.partitionBy(*destination_cols).orderBy(F.desc("units"), "sku")
    ranked = totals.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= top_n).select(
        *destination_cols, "place", "sku", "units", "order_count"
    )


def kit_candidates(store: Store) -> DataFrame:
    """Find frequent itemsets of two to four SKUs ordered together."""
    goods = sold_goods(store).select(
        F.col("order_id").alias("basket"), F.col("sku").alias("item")
    )
    basket_items = materialize(goods.distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_baskets = max(MIN_KIT_BASKETS, math.ceil(basket_count / KIT_SUPPORT_DIVISOR))
    return find_frequent_itemsets(basket_items, min_baskets, MAX_KIT_SIZE).select(
        F.col("items").alias("skus"),
        F.size("items").alias("kit_size"),
        F.col("count").alias("baskets"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )
