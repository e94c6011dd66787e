"""Weekly demand forecasts per SKU, using exponential smoothing.

The smoothed level is a weighted sum of past weeks, so it is a plain aggregate and weeks without
sales need no rows. Most SKUs sell too rarely to tune individually, so all share one half-life.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import to_calendar_date
from orderloom.functions.money import decimal_sum, coalesce_zero
from orderloom.plans.facts import sold_goods
from orderloom.sources.store import Store

HORIZON_WEEKS = 4
# Candidate half-lives, in weeks.
HALF_LIVES = (4, 8, 16, 32)
# Forecast origins for backtesting each candidate, in weeks relative to the first forecast week.
BACKTEST_OFFSETS = (-12, -8, -4)
FORECAST_DIGITS = 6


def forecast_weekly_demand(store: Store, first_week: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` units for the four weeks from ``first_week``, a Monday."""
    week = F.floor(
        F.datediff(to_calendar_date("order_date"), F.lit(first_week)) / 7
    ).cast("int")
    weekly_sales = materialize(
        sold_goods(store)
        .where(week < HORIZON_WEEKS)
        .groupBy("sku", week.alias("week"))
        .agg(decimal_sum("units").alias("actual"))
    )
    units = F.col("actual").cast("double").alias("units")
    history = weekly_sales.where(F.col("week") < 0).select("sku", "week", units)
    earliest_week = history.agg(F.min("week")).first()[0] or -1

    level = _smoothed_level(
        F.lit(_select_half_life(history, earliest_week)), F.lit(0), earliest_week
    )
    levels = history.groupBy("sku").agg(
        F.round(level, FORECAST_DIGITS).alias("forecast")
    )
    forecasts = levels.withColumn("week", F.explode(F.lit(list(range(HORIZON_WEEKS)))))
    return forecasts.join(
        weekly_sales.where(F.col("week") >= 0), ["sku", "week"], "left"
    ).select(
        "sku",
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        coalesce_zero("actual").alias("actual"),
        "forecast",
    )


def _smoothed_level(half_life: Column, origin: Column, earliest_week: int) -> Column:
    """Build an aggregate for the exponentially weighted mean over ``[earliest_week, origin)``."""
    decay = F.pow(0.5, 1 / half_life)
    weight = F.when(
        F.col("week") < origin, F.pow(decay, origin - 1 - F.col("week"))
    ).otherwise(0)
    total_weight = (1 - F.pow(decay, F.greatest(origin - earliest_week, F.lit(1)))) / (
        1 - decay
    )
    return F.sum(F.col("units") * weight / total_weight)


def _select_half_life(history: DataFrame, earliest_week: int) -> int:
    """Return the half-life with the lowest squared error in a backtest of the last twelve weeks."""
    backtests = history.withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
    backtests = backtests.withColumn("start", F.explode(F.lit(list(BACKTEST_OFFSETS))))
    origin = F.col("start")
    horizon_units = F.when(
        F.col("week").between(origin, origin + HORIZON_WEEKS - 1), F.col("units")
    )
    results = backtests.groupBy("sku", "half_life", "start").agg(
        _smoothed_level(F.col("half_life"), origin, earliest_week).alias("level"),
        (F.sum(horizon_units.otherwise(0)) / HORIZON_WEEKS).alias("mean_sold"),
    )
    squared_error = F.sum(F.pow(F.col("level") - F.col("mean_sold"), 2))
    errors = dict(
        results.groupBy("half_life").agg(squared_error.cast("float")).collect()
    )
    return min(HALF_LIVES, key=lambda half_life: errors.get(half_life, 0))
