"""Bucketed snapshots for pivoting attributes and joining them to entities without a shuffle.

Posts, items and the key/value tables are bucketed and sorted by entity id, all with the same
bucket count. The shuffle happens once at write time instead of in every job.

A hot entity would skew its bucket and cause a straggler task in each of those jobs. However, a
pivot needs only the entity's first and last row per known attribute key, so only those stay in the
bucket. The rest go to an unsorted overflow table that is read only by full-table scans.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.buckets import BucketSpec
from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.operators.joins import IdFilter
from orderloom.sources.schemas import SCHEMAS, get_id_column
from orderloom.sources.tables import PlainTable, Table

# Bucket column for each table. Tables not listed here are copied without bucketing.
BUCKET_COLUMNS = {
    "posts": "id",
    "postmeta": "post_id",
    "order_items": "order_item_id",
    "order_itemmeta": "order_item_id",
    "usermeta": "user_id",
}
# An entity id with more rows than this is treated as a hot key.
HOT_KEY_THRESHOLD = 1024

_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedAttributes(Table):
    """A key/value table whose ``buckets`` contain every row needed to pivot ``keys``."""

    buckets: DataFrame
    overflow: DataFrame
    keys: frozenset[str]

    @property
    def rows(self) -> DataFrame:
        """The union of bucketed and overflow rows. Bucketing is not preserved."""
        return self.buckets.union(self.overflow)

    def attributes(self, keys: Collection[str]) -> DataFrame:
        """Return the bucketed rows if they cover all requested keys, otherwise the full table."""
        return self.buckets if self.keys.issuperset(keys) else self.rows


def write_bucketed(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Collection[str]],
    folder: Location,
    num_buckets: int,
) -> None:
    """Write a bucketed snapshot of static tables, then publish it atomically as a new ``folder``.

    ``keys`` maps each key/value table to the attribute keys that jobs will pivot.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    staging = folder.parent.fresh("_draft")

    def write_table(name: str, df: DataFrame) -> None:
        if name not in BUCKET_COLUMNS:
            df.write.parquet((staging / name / "rows").path)
            return
        if name in keys:
            df, overflow = _split_overflow(df, name, keys[name])
            overflow.write.parquet((staging / name / "overflow").path)
        BucketSpec(BUCKET_COLUMNS[name], num_buckets).write(
            df, staging / name / "buckets"
        )

    run_in_parallel(
        folder.spark, *[partial(write_table, name, df) for name, df in tables.items()]
    )
    (staging / _LAYOUT_FILE).write_json(
        {"count": num_buckets, "keys": {n: sorted(keys[n]) for n in keys}}
    )
    staging.move_to(folder)


def is_bucketed(folder: Location) -> bool:
    """Return whether the folder was created by ``write_bucketed``."""
    return (folder / _LAYOUT_FILE).exists()


def bucketed_table(folder: Location, name: str) -> Table:
    """Read one table from a bucketed snapshot."""
    layout = (folder / _LAYOUT_FILE).read_json()
    reader = folder.spark.read.schema(SCHEMAS[name])
    if name not in BUCKET_COLUMNS:
        path = (folder / name / "rows").path
        return PlainTable(reader.parquet(path), [path])
    buckets = BucketSpec(BUCKET_COLUMNS[name], layout["count"]).read(
        folder / name / "buckets", SCHEMAS[name]
    )
    if name not in layout["keys"]:
        return PlainTable(buckets)
    overflow = reader.parquet((folder / name / "overflow").path)
    return BucketedAttributes(buckets, overflow, frozenset(layout["keys"][name]))


def _split_overflow(
    meta: DataFrame, name: str, keys: Collection[str]
) -> tuple[DataFrame, ...]:
    """Split a key/value table into bucket and overflow rows, shuffling only counts and ids."""
    bucket_col = BUCKET_COLUMNS[name]
    row_id = get_id_column(name)
    _, hot_ids = IdFilter.stored(
        meta.groupBy(bucket_col).count().where(F.col("count") > HOT_KEY_THRESHOLD),
        bucket_col,
    )
    hot_rows = hot_ids.rows_of(meta, bucket_col)
    per_key = hot_rows.where(F.col("meta_key").isin(*keys)).groupBy(
        bucket_col, "meta_key"
    )
    boundary_ids = per_key.agg(
        F.explode(F.array(F.min(row_id), F.max(row_id))).alias(row_id)
    )
    _, boundary_filter = IdFilter.stored(boundary_ids, row_id)
    bucket_rows = hot_ids.rows_without(meta, bucket_col).union(
        boundary_filter.rows_of(hot_rows, row_id)
    )
    return bucket_rows, boundary_filter.rows_without(hot_rows, row_id)
