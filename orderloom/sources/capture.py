"""Digest-based change data capture (CDC) for replicating tables that have no change log.

Alongside its rows, a replica stores a digest for each block of contiguous ids in each source file.
Files with an unchanged path, size and modification time are skipped. The rest are scanned to
compute digests, which shuffles about one row per thousand. Only blocks with mismatched digests are
diffed row by row, and only the replica's range partitions that contain changed rows are rewritten.
If many blocks differ, sub-block digests narrow the comparison first.

A digest consists of the row count and the sum of 64-bit row hashes, so the probability of missing
a changed block is about 1 in 2**64.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import Workspace
from orderloom.operators.joins import IdFilter, in_ranges
from orderloom.sources.ranged import RangedRows
from orderloom.sources.schemas import (
    LOOKUP_COLUMNS,
    SCHEMAS,
    SHOP_TABLES,
    get_column_types,
    get_id_column,
)
from orderloom.sources.tables import PlainTable, Table

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
# Rows whose ids differ only in this many low-order bits form a block and share a digest.
BLOCK_BITS = 10
# The same for sub-blocks (parts), used when more than MANY_BLOCKS_THRESHOLD blocks differ.
PART_BITS = 4
MANY_BLOCKS_THRESHOLD = 256

# Fingerprint that identifies a specific version of a file.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_FILE_COLUMN = "source_file"
_BLOCK_COLUMN = "id_block"
_PART_COLUMN = "id_part"
_DIGEST_COLUMNS = ("row_count", "high_sum", "low_sum")


def diff_rows(old_df: DataFrame, new_df: DataFrame, row_id: str) -> DataFrame:
    """Return ``row_id``, ``action`` and the ``old`` and ``new`` images of each changed row.

    Ids must be unique. The comparison is null-safe, and strings must match exactly.
    """
    before, after = (
        df.select(F.col(row_id).alias("row_id"), F.struct(*old_df.columns).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    action = (
        F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed_rows = before.join(after, "row_id", "full").where(
        ~F.equal_null("old", "new")
    )
    return changed_rows.select("row_id", action.alias("action"), "old", "new")


def read_changes(folder: Location, names: Sequence[str], schema: str) -> DataFrame:
    """Read ``diff_rows`` output from the named subfolders, for a table with this schema."""
    row_type = StructType.fromDDL(schema).simpleString()
    reader = folder.spark.read.schema(
        f"row_id bigint, action string, old {row_type}, new {row_type}"
    )
    return reader.parquet(*[(folder / name).path for name in names])


def get_old_and_new_rows(changes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode each change into its old and new table rows, appending any extra columns."""
    return changes.select(F.inline(F.array_compact(F.array("old", "new"))), *extra_cols)


def with_changes(table: RangedRows, changes: DataFrame, row_id: str) -> RangedRows:
    """Apply persisted ``diff_rows`` output to a table and return its new state."""
    stale_ids = IdFilter.of(changes.where(F.col("action") != INSERT), "row_id")
    upserts = changes.where(F.col("action") != DELETE).select("new.*")
    return table.rewritten(
        get_old_and_new_rows(changes),
        lambda df: stale_ids.rows_without(df, row_id).unionByName(upserts),
    )


@dataclass(frozen=True)
class TableCopy:
    """One version of a shop table's replica, stored in ``folder``.

    Attributes:
        files: The replica's range partitions, or None before the initial load.
        digests: The folder of source digests. If None, they are computed from the replica.
        seen: The ids of the source files covered by the digests.
        changes: The folder of changes that produced this version. Ledger rows have no primary
            key, so ledger changes contain only the ``row_id`` of each changed order.
    """

    folder: Location
    name: str
    files: Sequence | None = None
    digests: str | None = None
    seen: Sequence[int] = ()
    changes: str | None = None

    @property
    def table(self) -> RangedRows:
        """The replica's rows, sorted by export lookup key and then by id."""
        sort_key = list(
            dict.fromkeys([LOOKUP_COLUMNS[self.name], get_id_column(self.name)])
        )
        return RangedRows(self.folder, SCHEMAS[self.name], sort_key).with_files(
            self.files or ()
        )

    def record(self) -> dict:
        """Return the journal metadata needed to restore this version."""
        return {
            field: getattr(self, field)
            for field in ("files", "digests", "seen", "changes")
        }

    def refreshed(self, source: Table, work: Workspace) -> "TableCopy | None":
        """Return a version synced with the source, or None without writing if already in sync."""
        source_df = self._tagged(source)
        if self.files is None:
            return self._loaded(source_df if source.paths else work.keep(source_df))
        current_files = _list_file_ids(source)
        if current_files and current_files == set(self.seen):
            return None
        unchanged_files = current_files.intersection(self.seen)
        is_unchanged = _is_in_files(_FILE_COLUMN, unchanged_files)
        old_digests = self._known_digests()
        new_digests = work.keep(
            self._digests(source_df.where(~is_unchanged), _FILE_COLUMN, _BLOCK_COLUMN)
        )
        _, dirty_blocks = IdFilter.stored(
            _find_changed_groups(
                old_digests.where(~is_unchanged), new_digests, _BLOCK_COLUMN
            ),
            _BLOCK_COLUMN,
        )
        if not dirty_blocks.count:
            return None

        dirty_blocks, retained_digests = dirty_blocks.with_gaps(), old_digests.where(
            is_unchanged
        )
        id_ranges = [
            (start << BLOCK_BITS, (end + 1 << BLOCK_BITS) - 1)
            for start, end in dirty_blocks.ranges
        ]
        pruned_files = unchanged_files and unchanged_files.difference(
            _collect_file_ids(dirty_blocks.rows_of(retained_digests, _BLOCK_COLUMN))
        )
        new_df = source_df.where(
            ~_is_in_files(_FILE_COLUMN, pruned_files)
            & in_ranges(get_id_column(self.name), id_ranges)
        )
        old_df = self._tagged(
            PlainTable(self.table.within(get_id_column(self.name), id_ranges))
        )
        digests = retained_digests.unionByName(new_digests)
        use_sub_blocks = dirty_blocks.count > MANY_BLOCKS_THRESHOLD
        if not (use_sub_blocks and source.paths):
            # Recompute the digests, since a live source may have changed after the first scan.
            new_df = work.keep(dirty_blocks.rows_of(new_df, _BLOCK_COLUMN))
            digests = dirty_blocks.rows_without(digests, _BLOCK_COLUMN)
            digests = digests.unionByName(
                self._digests(new_df, _FILE_COLUMN, _BLOCK_COLUMN)
            )
        if use_sub_blocks:
            return self._saved(
                partial(self._changed_in_parts, dirty_blocks, old_df, new_df), digests
            )
        return self._saved(
            partial(self._changed, dirty_blocks.rows_of(old_df, _BLOCK_COLUMN), new_df),
            digests,
        )

    def overwritten(self, upserts: DataFrame) -> "TableCopy":
        """Upsert persisted rows by id and lookup key, without recording them in the change log."""
        row_id = get_id_column(self.name)
        ids = IdFilter.of(upserts, row_id)
        table = self.table.rewritten(
            upserts, lambda df: ids.rows_without(df, row_id).unionByName(upserts)
        )
        return TableCopy(self.folder, self.name, table.files)

    def _loaded(self, df: DataFrame) -> "TableCopy":
        def write_rows() -> TableCopy:
            return replace(self, files=self.table.rewritten(df, lambda _: df).files)

        return self._saved(write_rows, self._digests(df, _FILE_COLUMN, _BLOCK_COLUMN))

    def _changed_in_parts(
        self, blocks: IdFilter, old_df: DataFrame, new_df: DataFrame
    ) -> "TableCopy":
        """Apply changes, shuffling only dirty sub-blocks, as scattered edits touch most blocks."""
        sub_block_id = F.shiftright(get_id_column(self.name), PART_BITS)
        sides = [df.withColumn(_PART_COLUMN, sub_block_id) for df in (old_df, new_df)]
        digests = [
            self._digests(df.where(blocks.may_hold(_BLOCK_COLUMN)), _PART_COLUMN)
            for df in sides
        ]
        _, dirty_sub_blocks = IdFilter.stored(
            _find_changed_groups(*digests, _PART_COLUMN), _PART_COLUMN
        )
        candidates = [
            df.where(dirty_sub_blocks.may_hold(_PART_COLUMN)).drop(_PART_COLUMN)
            for df in sides
        ]
        return self._changed(*[blocks.rows_of(df, _BLOCK_COLUMN) for df in candidates])

    def _changed(self, old_df: DataFrame, new_df: DataFrame) -> "TableCopy":
        target = self.folder.fresh("changes")
        row_id = get_id_column(self.name)
        old_df = old_df.drop(_FILE_COLUMN, _BLOCK_COLUMN)
        new_df = new_df.drop(_FILE_COLUMN, _BLOCK_COLUMN)
        if self.name in SHOP_TABLES:
            diff_rows(old_df, new_df, row_id).write.parquet(target.path)
            changes = read_changes(self.folder, [target.name], SCHEMAS[self.name])
            table = with_changes(self.table, changes, row_id)
        else:
            changed_orders = _find_changed_groups(
                self._digests(old_df, row_id), self._digests(new_df, row_id), row_id
            )
            changed_orders, ids = IdFilter.stored(changed_orders, row_id)
            changed_orders.toDF("row_id").write.parquet(target.path)
            upserts = ids.rows_of(new_df, row_id)
            table = self.table.rewritten(
                changed_orders, lambda df: ids.rows_without(df, row_id).union(upserts)
            )
        return replace(self, files=table.files, changes=target.name)

    def _saved(
        self, write_rows: Callable[[], "TableCopy"], digests: DataFrame
    ) -> "TableCopy":
        target = self.folder.fresh("digests")
        observation = Observation()
        writer = digests.observe(
            observation, F.collect_set(_FILE_COLUMN).alias("files")
        ).write
        new_version, _ = run_in_parallel(
            target.spark, write_rows, partial(writer.parquet, target.path)
        )
        return replace(new_version, digests=target.name, seen=observation.get["files"])

    def _tagged(self, source: Table) -> DataFrame:
        block_expr = (
            f"shiftright({get_id_column(self.name)}, {BLOCK_BITS}) AS {_BLOCK_COLUMN}"
        )
        file_expr = f"{_FILE_ID_EXPR if source.paths else '0L'} AS {_FILE_COLUMN}"
        return source.rows.selectExpr(
            *get_column_types(self.name), file_expr, block_expr
        )

    def _digests(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Compute a digest per group.

        ``xxhash64`` skips nulls, so null flags are hashed too. The 32-bit halves of each hash are
        summed separately to avoid overflow.
        """
        hash_args = ", ".join(
            f"{name}, isnull({name})" for name in get_column_types(self.name)
        )
        agg_exprs = (
            "count(*)",
            "sum(shiftright(row_hash, 32))",
            "sum(row_hash & 4294967295)",
        )
        hashed = df.selectExpr(*group_cols, f"xxhash64({hash_args}) AS row_hash")
        return (
            hashed.groupBy(*group_cols)
            .agg(*map(F.expr, agg_exprs))
            .toDF(*group_cols, *_DIGEST_COLUMNS)
        )

    def _known_digests(self) -> DataFrame:
        if self.digests is None:
            return self._digests(
                self._tagged(PlainTable(self.table.rows)), _FILE_COLUMN, _BLOCK_COLUMN
            )
        schema = ", ".join(
            f"{name} bigint" for name in (_FILE_COLUMN, _BLOCK_COLUMN, *_DIGEST_COLUMNS)
        )
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / self.digests).path
        )


def is_in_unprocessed_file(*copies: TableCopy) -> Column:
    """Return a predicate matching rows from files that none of the replicas has ingested."""
    return ~_is_in_files(
        _FILE_ID_EXPR, [file_id for replica in copies for file_id in replica.seen]
    )


def _is_in_files(file_id_expr: str, files: Collection[int]) -> Column:
    """Return an ``IN`` predicate on the given file ids, which Spark uses for file pruning."""
    return F.expr(
        f"{file_id_expr} IN ({', '.join(f'{n}L' for n in files)})" if files else "false"
    )


def _list_file_ids(source: Table) -> set[int]:
    """List the ids of a table's files without reading their contents."""
    if not source.paths:
        return set()
    listing = source.rows.sparkSession.read.load(list(source.paths), "binaryFile")
    return {row[0] for row in listing.selectExpr(_FILE_ID_EXPR).collect()}


def _collect_file_ids(digests: DataFrame) -> list[int]:
    return digests.agg(F.collect_set(_FILE_COLUMN)).first()[0]


def _find_changed_groups(
    old_digests: DataFrame, new_digests: DataFrame, group_col: str
) -> DataFrame:
    """Return the groups whose summed digests differ. Moving a row between files is not a change."""
    signed_digests = new_digests.select(group_col, *_DIGEST_COLUMNS).union(
        old_digests.select(group_col, *[-F.col(c) for c in _DIGEST_COLUMNS])
    )
    mismatch_expr = " OR ".join(
        f"sum(CAST({c} AS decimal(20, 0))) != 0" for c in _DIGEST_COLUMNS
    )
    compared = signed_digests.groupBy(group_col).agg(
        F.expr(mismatch_expr).alias("differs")
    )
    return compared.where("differs").select(group_col)
