"""Versioned Parquet tables with atomic commits.

Rows are written to a new folder, then committed by appending a journal entry that lists the
version's folders. A write that fails before the commit leaves the previous version current, and
folders are immutable once written. If two writers start from the same version, one fails.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.cluster.locations import Location
from orderloom.operators.joins import skew_join_condition
from orderloom.sources.journal import Journal

# Each update adds a folder. Above this limit, small folders are compacted to keep reads cheap.
MAX_FOLDERS = 16
# Parquet skips data at page granularity, so tables used for point lookups get small pages.
LOOKUP_WRITE_OPTIONS = {"parquet.page.row.count.limit": 1024}

_LAYER_COLUMN = "_layer"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table in ``folder``. Updates upsert by ``key``, or append if there is no key.

    Files are sorted by the ``lookup`` column, so that filters on it can skip most data, and
    then by the ``then_by`` columns.
    """

    folder: Location
    key: Sequence[str] = ()
    lookup: str | None = None
    then_by: Sequence[str] = ()

    @property
    def versions(self) -> Journal:
        """The commit journal, with one labelled entry per version."""
        return Journal(self.folder / "versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return self.versions.find(label) is not None

    def read(self, version: int = -1) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        if not self.exists():
            raise FileNotFoundError(
                f"no version has been committed in {self.folder.path}"
            )
        commit = self.versions[version]
        return self._merged(commit["folders"], StructType.fromJson(commit["schema"]))

    def replace(
        self,
        rows: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> None:
        """Overwrite the table by committing ``rows`` as the next version.

        If ``rows`` derives from this table, pass the version count at read time as ``version``.
        """
        version = len(self.versions) if version is None else version
        self._commit(
            version, label, [self._write(rows, version, partition_by)], rows.schema
        )

    def update(self, rows: DataFrame, label: str, version: int | None = None) -> None:
        """Upsert ``rows`` as a new version, replacing all existing rows with matching keys.

        Only these rows are written, apart from occasional compaction of folders that are not much
        larger than the newer ones combined. Cost therefore scales with the changes, not the table.
        """
        version = len(self.versions) if version is None else version
        previous_folders = self.versions[version - 1]["folders"] if version else []
        folders = [*previous_folders, self._write(rows, version)]
        if len(folders) > MAX_FOLDERS:
            sizes = [(self.folder / name).size() for name in folders]
            start = len(folders) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            compacted = self._merged(folders[start:], rows.schema)
            compacted = (
                compacted.orderBy(self.lookup, *self.then_by)
                if self.lookup
                else compacted
            )
            folders[start:] = [self._write(compacted, version)]
        self._commit(version, label, folders, rows.schema)

    def _write(
        self, rows: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> str:
        data_dir = self.folder.fresh(f"rows-{version:010d}")
        writer = rows.write
        if self.lookup:
            sorted_rows = rows.sortWithinPartitions(self.lookup, *self.then_by)
            writer = sorted_rows.write.options(**LOOKUP_WRITE_OPTIONS)
        writer.partitionBy(*partition_by).parquet(data_dir.path)
        return data_dir.name

    def _commit(
        self, version: int, label: str, folders: list[str], schema: StructType
    ) -> None:
        self.versions.append(
            version, label, {"schema": schema.jsonValue(), "folders": folders}
        )

    def _merged(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        paths = [(self.folder / name).path for name in folders]
        layers = [reader.parquet(path).select(*schema.names) for path in paths]
        if len(layers) == 1 or not self.key:
            return reduce(DataFrame.unionByName, layers)
        indexed_layers = [
            layer.withColumn(_LAYER_COLUMN, F.lit(i)) for i, layer in enumerate(layers)
        ]
        rows = reduce(DataFrame.unionByName, indexed_layers).alias("row")
        updates = (
            reduce(DataFrame.unionByName, indexed_layers[1:])
            .select(*self.key, _LAYER_COLUMN)
            .distinct()
        )
        is_older = F.col(f"row.{_LAYER_COLUMN}") < F.col(f"update.{_LAYER_COLUMN}")
        join_condition = [*skew_join_condition("row", "update", self.key), is_older]
        return rows.join(updates.alias("update"), join_condition, "left_anti").drop(
            _LAYER_COLUMN
        )


def publish_table(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the next version of the table in ``folder`` and read it back."""
    table = VersionedTable(folder)
    table.replace(rows, "published", partition_by)
    return table.read()
