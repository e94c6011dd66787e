"""Approximate per-group quantiles, where each estimate is an actual value from the group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.cluster.scratch import materialize

# A quantile's rank error is at most the group size divided by this value.
ACCURACY = 1000
# The sketch stores doubles, which are guaranteed to preserve this many significant digits.
DOUBLE_DIGITS = 15


def quantile_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return exact ``count``, ``min`` and ``max`` and the named approximate quantiles per group.

    One pass builds mergeable sketches. A second runs only if some estimates exceed double
    precision, to recover the exact values they represent.
    """
    value_type = df.schema[value_col].dataType
    as_double = F.col(value_col).cast("double")
    summary = materialize(
        df.groupBy(*keys).agg(
            F.count(value_col).alias("count"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            F.percentile_approx(
                as_double, list(probabilities.values()), ACCURACY
            ).alias("estimates"),
        )
    )
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(probabilities)
    }
    quantiles = {
        name: estimate.cast(value_type) for name, estimate in estimates.items()
    }

    scale = value_type.scale if isinstance(value_type, DecimalType) else 0
    exact_limit = 10 ** (DOUBLE_DIGITS - scale)
    inexact = summary.where(
        F.exists("estimates", lambda estimate: F.abs(estimate) >= exact_limit)
    )
    if not inexact.isEmpty():
        large_values = (
            df.where(F.abs(value_col) >= exact_limit)
            .select(*keys, value_col)
            .distinct()
        )
        exact_values = [
            F.min(F.when(as_double == estimate, F.col(value_col))).alias(name)
            for name, estimate in estimates.items()
        ]
        restored = (
            large_values.join(inexact, list(keys)).groupBy(*keys).agg(*exact_values)
        )
        summary = summary.join(restored, list(keys), "left")
        quantiles = {
            name: F.coalesce(name, quantile) for name, quantile in quantiles.items()
        }
    return summary.withColumns(quantiles).drop("estimates")
