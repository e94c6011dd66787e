"""The table read interface. Implementations with a suitable layout can avoid full scans."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import IdFilter


class Table:
    """A table's ``rows`` and, if any, the Parquet ``paths`` that contain exactly those rows."""

    rows: DataFrame
    paths: Sequence[str] = ()

    def near(self, lookup_expr: str, ids: IdFilter) -> DataFrame:
        """Return rows whose SQL ``lookup_expr`` matches an ID. May return a few extra rows."""
        return self.rows.where(ids.may_hold(F.expr(lookup_expr)))

    def attributes(self, keys: Collection[str]) -> DataFrame:
        """Return at least each entity's first and last key/value row for each given key."""
        return self.rows


@dataclass(frozen=True)
class PlainTable(Table):
    """A table with no guaranteed sort order."""

    rows: DataFrame
    paths: Sequence[str] = ()
