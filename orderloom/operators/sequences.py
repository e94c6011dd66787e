"""Window functions for skewed groups that are too large for one task.

Rows are globally sorted and split into fixed-size slices, so a large group spans many slices. A
window function runs within each slice of a group, and one-row aggregates of the neighbouring
slices correct its result at the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize

SLICE_ROWS = 65_536
# Up to this rank, Spark pushes the per-group limit down before the shuffle.
MAX_PUSHED_RANK = 1000

_SLICE = "_slice"
_SUMMARY = "_summary"
_CARRY = "_carry"
_EVERYONE = "_everyone"
_DESCENDING = "_descending"
_COMBINED_BY = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and ordered by ``order_by``.

    Together, these columns must be unique and non-null. Call ``split`` once, then apply any of the
    ``with_*`` methods. Rows may be filtered between calls.
    """

    keys: Sequence[str]
    order_by: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices and materialize them so every pass sees the same boundaries."""
        sorted_df = df.orderBy(*self.keys, *self.order_by)
        slice_number = F.expr(f"monotonically_increasing_id() DIV {SLICE_ROWS}")
        return materialize(sorted_df.withColumn(_SLICE, slice_number))

    def with_previous(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the previous row's columns, or null for a group's first row."""
        value = F.struct(*columns)
        last_value = F.max_by(value, F.struct(*self.order_by))
        carry_df = self._with_carry(df, last_value, F.lag(_SUMMARY).over(self._slices))
        previous_value = F.coalesce(F.lag(value).over(self._within_slice), _CARRY)
        return carry_df.withColumn(name, previous_value).drop(_CARRY)

    def with_latest(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the last non-null value of each named expression over the group's preceding rows."""
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        preceding_rows = self._within_slice.rowsBetween(Window.unboundedPreceding, -1)
        summaries, carries, results = [], [], {}
        for name, value in values.items():
            sort_key = F.when(value.isNotNull(), F.struct(*self.order_by))
            summaries.append(F.max_by(value, sort_key).alias(name))
            carries.append(
                F.last(f"{_SUMMARY}.{name}", True).over(preceding_slices).alias(name)
            )
            results[name] = F.coalesce(
                F.last(value, True).over(preceding_rows), f"{_CARRY}.{name}"
            )
        carry_df = self._with_carry(df, F.struct(*summaries), F.struct(*carries))
        return carry_df.withColumns(results).drop(_CARRY)

    def with_next(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the next row's columns, or null for a group's last row."""
        value = F.struct(*columns)
        first_value = F.min_by(value, F.struct(*self.order_by))
        carry_df = self._with_carry(
            df, first_value, F.lead(_SUMMARY).over(self._slices)
        )
        next_value = F.coalesce(F.lead(value).over(self._within_slice), _CARRY)
        return carry_df.withColumn(name, next_value).drop(_CARRY)

    def with_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = self._with_carry(
            df, F.count("*"), F.sum(_SUMMARY).over(preceding_slices)
        )
        row_number = F.row_number().over(self._within_slice) + F.coalesce(
            _CARRY, F.lit(0)
        )
        return carry_df.withColumn(name, row_number).drop(_CARRY)

    def with_running(
        self, df: DataFrame, **aggregates: tuple[Callable, str]
    ) -> DataFrame:
        """Add each named aggregate as a running ``sum`` or ``bit_xor`` of a column per group.

        The frame includes the current row. The columns must not contain nulls.
        """
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summaries, carries, results = [], [], {}
        for name, (agg_func, column) in aggregates.items():
            summaries.append(agg_func(column).alias(name))
            carries.append(
                agg_func(f"{_SUMMARY}.{name}").over(preceding_slices).alias(name)
            )
            offset = F.coalesce(f"{_CARRY}.{name}", F.lit(0))
            results[name] = _COMBINED_BY[agg_func](
                offset, agg_func(column).over(running_window)
            )
        carry = F.when(F.row_number().over(self._slices) > 1, F.struct(*carries))
        carry_df = self._with_carry(df, F.struct(*summaries), carry)
        return carry_df.withColumns(results).drop(_CARRY)

    def first_rows(self, df: DataFrame, count: int, name: str) -> DataFrame:
        """Return the first ``count`` rows per group with row numbers. Expects unsplit input."""
        if count <= MAX_PUSHED_RANK:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order_by)
            numbered = df.withColumn(name, F.row_number().over(group_window))
        else:
            numbered = self.with_number(self.split(df), name).drop(_SLICE)
        return numbered.where(F.col(name) <= count)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order_by)

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        summaries = df.groupBy(*slice_keys).agg(summary.alias(_SUMMARY))
        carries = summaries.select(*slice_keys, carry.alias(_CARRY)).where(
            F.col(_CARRY).isNotNull()
        )
        return df.join(carries, slice_keys, "left")


def with_place(df: DataFrame, score: str, tie_break: str, name: str) -> DataFrame:
    """Add a 1-based global rank by descending score, then by the unique column ``tie_break``."""
    window = SlicedWindow([_EVERYONE], [_DESCENDING, tie_break])
    keyed_df = df.withColumns({_EVERYONE: F.lit(0), _DESCENDING: -F.col(score)})
    return window.with_number(window.split(keyed_df), name).drop(
        _EVERYONE, _DESCENDING, _SLICE
    )
