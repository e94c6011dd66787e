"""Read and write Parquet tables that are bucketed and sorted by a key.

A bucketed table needs no shuffle to aggregate on its key, or to join on it with a table that has
the same bucket count. Spark stores bucketing metadata only in its catalog, so each directory is
registered just long enough to write or open it. No persistent metastore is required.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.cluster.locations import Location
from orderloom.functions.text import sql_text


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to suit the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` hash buckets on column ``key``, each a single file sorted by it."""

    key: str
    count: int

    def write(self, df: DataFrame, location: Location) -> DataFrame:
        """Write the DataFrame to a new directory and return the bucketed table."""
        if location.exists():
            raise FileExistsError(location.path)
        writer = df.repartition(self.count, self.key).write.bucketBy(
            self.count, self.key
        )
        with _temp_table_name(location.spark) as name:
            writer.sortBy(self.key).saveAsTable(name, "parquet", path=location.uri)
            return location.spark.table(name)

    def read(self, location: Location, schema: str) -> DataFrame:
        """Read a bucketed table created by ``write`` in this session or an earlier one."""
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with _temp_table_name(location.spark) as name:
            table_ddl = f"{name} ({schema}) USING parquet {bucket_clause}"
            location.spark.sql(
                f"CREATE TABLE {table_ddl} LOCATION {sql_text(location.uri)}"
            )
            return location.spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Dropping it leaves its files and existing DataFrames intact.
    """
    name = f"buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
