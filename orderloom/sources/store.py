"""Read and validate the tables of a single web shop."""

from collections.abc import Callable, Collection
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.cluster.locations import Location
from orderloom.operators.joins import IdFilter
from orderloom.sources.bucketed import bucketed_table, is_bucketed
from orderloom.sources.replica import Replica
from orderloom.sources.schemas import (
    LOOKUP_COLUMNS,
    NULLABLE_COLUMNS,
    SCHEMAS,
    SchemaError,
    get_column_types,
)
from orderloom.sources.tables import PlainTable, Table

SKU_KEY = "_sku"

# Per-type sentinels that never occur in shop data. A missing column reads as one instead of null.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483647",
    "string": r"'\U0010FFFFabsent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
}


class Store:
    """Access to a shop's tables by name, as in ``store.posts`` or ``store.table("posts")``.

    Tables are opened lazily, so a job needs only the tables it reads. ``check`` raises if a table
    opened so far violates its schema, and can be restricted to specific tables and files.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame | Table],
        check: Callable[..., None] = lambda *_: None,
        skus: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.check = check
        self._open_table = cache(open_table)
        self._skus = skus

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"a store has no table {name!r}")
        return self.table(name)

    def stored(self, name: str) -> Table:
        """Return the named table as a ``Table``, which supports layout-aware reads."""
        table = self._open_table(name)
        return table if isinstance(table, Table) else PlainTable(table)

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table."""
        return self.stored(name).rows

    def near(self, name: str, ids: IdFilter) -> DataFrame:
        """Prefilter a table by post, order, item or user IDs. May return a few extra rows."""
        return self.stored(name).near(LOOKUP_COLUMNS[name], ids)

    def attributes(self, name: str, keys: Collection[str]) -> DataFrame:
        """Return at least each entity's first and last key/value row for each given key."""
        return self.stored(name).attributes(keys)

    @property
    def skus(self) -> DataFrame:
        """The first (``sku``) and last (``last_sku``) stored SKU per ``post_id`` that has one."""
        if self._skus is not None:
            return self._skus
        return _skus_in(self.attributes("postmeta", [SKU_KEY]))

    def skus_near(self, posts: IdFilter) -> DataFrame:
        """Return the SKUs of the given posts. May include a few other posts."""
        if self._skus is not None:
            return self._skus.where(posts.may_hold("post_id"))
        return _skus_in(self.near("postmeta", posts))

    def replace(
        self, skus: DataFrame | None = None, **tables: DataFrame | Table | Callable
    ) -> "Store":
        """Return a copy with the given tables overridden. Callables are evaluated on first use."""

        def open_table(name: str) -> DataFrame | Table:
            table = tables[name] if name in tables else self.stored(name)
            return table() if callable(table) else table

        return Store(
            self.spark, open_table, self.check, self._skus if skus is None else skus
        )


def get_table_path(folder: str, table: str) -> str:
    """Return the table's Parquet path under ``folder``."""
    return f"{folder}/{table}.parquet"


def read_store(spark: SparkSession, folder: str) -> Store:
    """Open the Parquet tables in ``folder`` as a store, using their declared schemas.

    The folder may also be a bucketed snapshot or a replica, both of which are validated on write.
    """
    location = Location(spark, folder)
    opened_tables = set()
    if is_bucketed(location):
        return Store(spark, partial(bucketed_table, location))
    if num_versions := len(Replica(location).versions):
        return read_replica_store(Replica(location), num_versions - 1)

    def open_table(name: str) -> Table:
        opened_tables.add(name)
        path = get_table_path(folder, name)
        return PlainTable(spark.read.schema(SCHEMAS[name]).parquet(path), [path])

    def check(
        tables: Collection[str] = tuple(SCHEMAS), only: Column | str = "true"
    ) -> None:
        check_files(spark, folder, sorted(opened_tables.intersection(tables)), only)

    return Store(spark, open_table, check)


def read_replica_store(replica: Replica, version: int) -> Store:
    """Open the given replica version as a store."""
    replica_tables = replica.copies(version)

    def open_table(name: str) -> Table:
        if name not in replica_tables:
            raise FileNotFoundError(
                f"the replica in {replica.folder.path} has no table {name}"
            )
        return replica_tables[name].table

    return Store(replica.folder.spark, open_table)


def check_files(
    spark: SparkSession,
    folder: str,
    tables: Collection[str],
    only: Column | str = "true",
) -> None:
    """Raise ``SchemaError`` if a table file lacks a column or has nulls in a non-nullable one.

    Spark reads a missing column as nulls, so a ledger missing its flag would reship everything.
    The predicates are pushed down to Parquet statistics, so valid files need mostly footer reads.
    """
    violations = [
        _find_schema_violations(spark, get_table_path(folder, table), table, only)
        for table in tables
    ]
    if violations and (
        violation := reduce(DataFrame.union, violations).orderBy("fault").first()
    ):
        raise SchemaError(violation[0])


def _skus_in(postmeta: DataFrame) -> DataFrame:
    entry = F.struct("meta_id", "meta_value")
    sku_rows = postmeta.where(F.col("meta_key") == SKU_KEY)
    return sku_rows.groupBy("post_id").agg(
        F.min(entry)["meta_value"].alias("sku"),
        F.max(entry)["meta_value"].alias("last_sku"),
    )


def _find_schema_violations(
    spark: SparkSession, path: str, table: str, only: Column | str
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    checks = {}
    for name, dtype in get_column_types(table).items():
        if name in NULLABLE_COLUMNS:
            schema[name].metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]}
            checks[f"{name} = {_MISSING_COLUMN_SENTINELS[dtype]}"] = (
                f"{table} has no column {name} in "
            )
        else:
            checks[f"{name} IS NULL"] = (
                f"{table} has no column {name}, or nulls in it, in "
            )
    cases = " ".join(
        f"WHEN {predicate} THEN '{message}'" for predicate, message in checks.items()
    )
    invalid_rows = (
        spark.read.schema(schema).parquet(path).where(only).where(" OR ".join(checks))
    )
    return invalid_rows.selectExpr(f"CASE {cases} END || _metadata.file_path AS fault")
