"""Copy a shop's database tables into a snapshot that export runs can read repeatedly."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.sources.replica import Replica
from orderloom.sources.schemas import (
    DATABASE_TABLES,
    SHOP_TABLES,
    SchemaError,
    get_column_types,
    get_id_column,
)
from orderloom.sources.store import Store, check_files, read_store, get_table_path


def check_columns(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` if a declared column of the table is missing or has the wrong type."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    for name, expected_type in get_column_types(table).items():
        if name not in actual_types:
            raise SchemaError(f"{table} has no column {name}")
        if actual_types[name] != expected_type:
            raise SchemaError(
                f"{table}.{name} is {actual_types[name]}, not {expected_type}"
            )


def read_validated_store(spark: SparkSession, folder: str) -> Store:
    """As ``read_store``, which would read a missing column as nulls, but check the files first."""

    def validate_table(table: str) -> None:
        check_columns(spark.read.parquet(get_table_path(folder, table)), table)

    run_in_parallel(
        spark, *[partial(validate_table, table) for table in DATABASE_TABLES]
    )
    check_files(spark, folder, DATABASE_TABLES)
    return read_store(spark, folder)


def write_snapshot(store: Store, folder: Location) -> Store:
    """Copy the database tables to a staging directory, then move it to the new ``folder``.

    The source can change during the copy. Posts are copied first, so any order that shows as paid
    has its items and attributes, which are written before payment, in the tables copied later.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    staging_dir = folder.parent.fresh("_draft")

    def copy_table(table: str) -> None:
        store.table(table).write.parquet(get_table_path(staging_dir.path, table))

    copy_table("posts")
    run_in_parallel(
        store.spark,
        *[partial(copy_table, name) for name in DATABASE_TABLES if name != "posts"],
    )
    staging_dir.move_to(folder)
    return read_store(store.spark, folder.path)


def refresh_replica(
    replica: Replica, store: Store, tables: Sequence[str] = SHOP_TABLES
) -> int:
    """Sync a replica with a store and return the replica version that matches the store."""
    return replica.refresh({name: store.stored(name) for name in tables}, store.check)


def read_changed_rows(replica: Replica, versions: Sequence[int]) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``action`` for the changes in the given versions."""
    changes = [
        replica.changes(name, versions).select(
            F.lit(name).alias("table_name"), "row_id", "action"
        )
        for name in SHOP_TABLES
    ]
    return reduce(DataFrame.union, changes)


def compute_table_stats(store: Store) -> DataFrame:
    """Compute statistics per database table for reconciling a copy with its source."""
    table_stats = [
        _compute_stats(store.table(table), table) for table in DATABASE_TABLES
    ]
    return reduce(DataFrame.unionByName, table_stats)


def _compute_stats(df: DataFrame, table: str) -> DataFrame:
    column_types = get_column_types(table)
    string_cols = [
        name for name, data_type in column_types.items() if data_type == "string"
    ]
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(get_id_column(table)).alias("min_id"),
        F.max(get_id_column(table)).alias("max_id"),
        sum(F.count_if(F.isnull(name)) for name in column_types).alias("null_cells"),
        sum(F.coalesce(F.sum(F.length(name)), F.lit(0)) for name in string_cols).alias(
            "text_chars"
        ),
    )
