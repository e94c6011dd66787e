"""Range-partitioned tables with one sorted Parquet file per key range.

A snapshot is a list of files and their key ranges. Lookups prune files by key range, updates
rewrite only the affected files (copy-on-write), and a full read is a plain scan. Files are
immutable, so earlier snapshots stay readable.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.locations import Location
from orderloom.operators.joins import MAX_RANGES, IdFilter, Ranges, in_ranges
from orderloom.sources.journal import Journal
from orderloom.sources.tables import Table
from orderloom.sources.versioned import LOOKUP_WRITE_OPTIONS

# Target file count per table, subject to the bounds on rows per file.
TARGET_FILES = 4096
MIN_FILE_ROWS = 1 << 18
MAX_FILE_ROWS = 1 << 24

_RANGE_COLUMN = "stretch"
_ORIGIN_COLUMN = "_origin"

Edit = Callable[[DataFrame], DataFrame]


class RangeFile(NamedTuple):
    """File statistics: first and last key, and the min/max (``extents``) of each key component."""

    first: list[int]
    last: list[int]
    extents: list[list[int]]
    rows: int
    path: str


@dataclass(frozen=True)
class RangedRows(Table):
    """A table snapshot in ``folder``, sorted by ``key``: SQL expressions giving non-null bigints.

    Keys need not be unique, and a heavily skewed key spans multiple files.
    """

    folder: Location
    schema: str
    key: Sequence[str]
    files: Sequence[RangeFile] = ()

    def with_files(self, entries: Sequence[Sequence]) -> "RangedRows":
        """Return the snapshot described by a saved ``files`` list."""
        return replace(self, files=sorted(RangeFile(*file) for file in entries))

    @cached_property
    def rows(self) -> DataFrame:
        """All rows in the snapshot."""
        return self._read(self.files)

    @property
    def paths(self) -> list[str]:
        """The paths of all data files in the snapshot."""
        return [(self.folder / file.path).path for file in self.files]

    def near(self, lookup: str, ids: IdFilter) -> DataFrame:
        """See ``Table.near``. ``lookup`` must be a key component; the first one prunes best."""
        files = self._overlapping(lookup, ids.ranges)
        if len(files) > MAX_RANGES and lookup == self.key[0]:
            spans, _ = _find_file_spans(files, ids.ids, ids.ids.columns)
            files = [
                files[n] for n in sorted({n for span in spans for n in range(*span)})
            ]
        return self._read(files).where(ids.may_hold(F.expr(lookup)))

    def within(self, lookup: str, ranges: Ranges) -> DataFrame:
        """Return rows whose key component ``lookup`` falls in any of the inclusive ranges."""
        df = self._read(self._overlapping(lookup, ranges))
        return df.where(in_ranges(F.expr(lookup), ranges))

    def rewritten(self, changed_keys: DataFrame, transform: Edit) -> "RangedRows":
        """Apply ``transform`` to the affected files and return the new snapshot.

        It receives all rows of those files, but may only insert, update or delete rows matching
        ``changed_keys``. A small file that follows an affected one is compacted with it, so small
        files do not accumulate. No new file spans the key range of a retained file.
        """
        spans, num_changed = _find_file_spans(self.files, changed_keys, self.key)
        rows_per_file = (
            sum(file.rows for file in self.files) + num_changed
        ) // TARGET_FILES
        rows_per_file = min(max(rows_per_file, MIN_FILE_ROWS), MAX_FILE_ROWS)
        # A key that falls between two files is assigned to the earlier one.
        affected = {
            max(n, 0) for start, end in spans for n in range(min(start, end - 1), end)
        }
        to_rewrite = {
            n: file
            for n, file in enumerate(self.files)
            if n in affected or (n - 1 in affected and 2 * file.rows < rows_per_file)
        }
        range_starts = [
            file.first for n, file in to_rewrite.items() if n - 1 not in to_rewrite
        ]
        existing_df = self._read([*to_rewrite.values()])
        updated_df = transform(existing_df).select(*existing_df.columns)
        updated_df = _rank(
            updated_df, _RANGE_COLUMN, range_starts[1:], self.key, operator.le
        )
        num_partitions = round(
            (sum(file.rows for file in to_rewrite.values()) + num_changed)
            / rows_per_file
        )
        unchanged = [file for n, file in enumerate(self.files) if n not in to_rewrite]
        return (
            self.with_files(
                [*unchanged, *self._write(updated_df, max(num_partitions, 1))]
            )
            if num_changed
            else self
        )

    def _overlapping(self, lookup: str, ranges: Ranges) -> list[RangeFile]:
        def overlaps(min_key: int, max_key: int) -> bool:
            return any(start <= max_key and min_key <= end for start, end in ranges)

        return [
            file
            for file in self.files
            if overlaps(*file.extents[self.key.index(lookup)])
        ]

    def _read(self, files: Sequence[RangeFile]) -> DataFrame:
        paths = replace(self, files=files).paths
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, num_partitions: int) -> list[RangeFile]:
        """Write sorted files and return their stats. Keys are salted by source partition id."""
        target = self.folder.fresh("rows")
        key_cols = [F.expr(expr) for expr in self.key]
        rows = rows.withColumn(_ORIGIN_COLUMN, F.spark_partition_id())
        sorted_df = rows.repartitionByRange(
            num_partitions, *key_cols, _ORIGIN_COLUMN
        ).sortWithinPartitions(_RANGE_COLUMN, *key_cols)
        writer = sorted_df.drop(_ORIGIN_COLUMN).write.options(
            **LOOKUP_WRITE_OPTIONS, maxRecordsPerFile=0
        )
        writer.partitionBy(_RANGE_COLUMN).parquet(target.path)

        written_df = target.spark.read.schema(
            f"{self.schema}, {_RANGE_COLUMN} int"
        ).parquet(target.path)
        path = F.format_string(
            f"{target.name}/{_RANGE_COLUMN}=%d/%s", _RANGE_COLUMN, "file_name"
        )
        # Find a sorted file's first and last key by row index; min over arrays needs another sort.
        with_metadata = written_df.select(
            "*", "_metadata.file_name", "_metadata.row_index"
        )
        stats_df = with_metadata.groupBy(_RANGE_COLUMN, "file_name").agg(
            F.array(*[F.min_by(col, "row_index") for col in key_cols]).alias("first"),
            F.array(*[F.max_by(col, "row_index") for col in key_cols]).alias("last"),
            F.array(*[F.array(F.min(col), F.max(col)) for col in key_cols]).alias(
                "extents"
            ),
            F.count("*").alias("rows"),
        )
        return [
            RangeFile(*row)
            for row in stats_df.select(*RangeFile._fields[:-1], path).collect()
        ]


@dataclass(frozen=True)
class RangePartitionedTable:
    """A journal of table snapshots. If two writers start from the same version, one fails."""

    folder: Location
    schema: str
    key: Sequence[str]

    @property
    def versions(self) -> Journal:
        """The commit log, with one labelled entry per version."""
        return Journal(self.folder / "versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return self.versions.find(label) is not None

    def state(self, version: int | None = -1) -> RangedRows:
        """Return a version's snapshot, by default the latest. None gives the initial empty one."""
        files = [] if version is None else self.versions[version]["files"]
        return RangedRows(self.folder, self.schema, self.key).with_files(files)

    def read(self, version: int = -1) -> DataFrame:
        """Read a version of the table, by default the latest."""
        return self.state(version).rows

    def replace(self, rows: DataFrame, label: str, version: int | None = None) -> None:
        """Commit a new version that overwrites the table with the materialized ``rows``.

        If they were derived from this table, pass its version count at read time as ``version``.
        """
        version = len(self.versions) if version is None else version
        snapshot = self.state(None).rewritten(rows, lambda _: rows)
        self.versions.append(version, label, {"files": snapshot.files})

    def edit(
        self,
        changed_keys: DataFrame,
        transform: Edit,
        label: str,
        version: int | None = None,
    ) -> None:
        """Commit a new version, rewriting only the key ranges affected by ``changed_keys``."""
        version = len(self.versions) if version is None else version
        snapshot = self.state(version - 1 if version else None).rewritten(
            changed_keys, transform
        )
        self.versions.append(version, label, {"files": snapshot.files})


def _find_file_spans(
    files: Sequence[RangeFile], rows: DataFrame, key: Sequence[str]
) -> tuple[list, int]:
    """Return the distinct half-open file index ranges for the rows' keys, and the row count."""
    if not files:
        return [], rows.count()
    keys_df = rows.selectExpr(*[f"{expr} AS part_{n}" for n, expr in enumerate(key)])
    ranked_df = _rank(
        keys_df, "start", [file.last for file in files], keys_df.columns, operator.lt
    )
    ranked_df = _rank(
        ranked_df, "end", [file.first for file in files], keys_df.columns, operator.le
    )
    spans = ranked_df.groupBy("start", "end").count().collect()
    return [span[:2] for span in spans], sum(span["count"] for span in spans)


def _rank(
    rows: DataFrame,
    name: str,
    bounds: Sequence[list[int]],
    key: Sequence[str],
    is_before: Callable,
) -> DataFrame:
    """Add a column counting the sorted bounds that precede each row's key, using binary search.

    Each step computes one bit of the count in a separate projection, because Spark generates code
    for projections but would interpret a loop over an array for every row.
    """
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        pivots, precedes_key = bounds[(1 << bit) - 1 :: 2 << bit], None
        for n, key_col in reversed([*enumerate(map(F.expr, key))]):
            pivots_csv = ",".join(str(pivot[n]) for pivot in pivots)
            bound = F.get(
                F.split(F.lit(pivots_csv), ",").cast("array<bigint>"), F.col(name)
            )
            if precedes_key is None:
                precedes_key = is_before(bound, key_col)
            else:
                precedes_key = (bound < key_col) | ((bound == key_col) & precedes_key)
        rows = rows.withColumn(
            name, 2 * F.col(name) + F.when(precedes_key, 1).otherwise(0)
        )
    return rows
