"""An incrementally refreshed snapshot of a shop's tables that retains the captured changes.

Tables are sorted by the lookup keys that exports use, so reading a few orders touches only a few
files. A single journal entry records the state of all tables, so they are updated atomically.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import workspace
from orderloom.sources.capture import TableCopy, is_in_unprocessed_file, read_changes
from orderloom.sources.journal import Journal
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import Table


@dataclass(frozen=True)
class Replica:
    """A replica stored in ``folder``. Its versions are numbered from 0."""

    folder: Location

    @property
    def versions(self) -> Journal:
        """The commit log. A refresh adds an entry only if it detects changes."""
        return Journal(self.folder / "refreshes")

    def copies(self, version: int) -> dict[str, TableCopy]:
        """Return the tables at a version. Version -1 is the empty state before the first commit."""
        records = self.versions[version]["tables"] if version >= 0 else {}
        return {
            name: TableCopy(self.folder / name, name, **metadata)
            for name, metadata in records.items()
        }

    def refresh(
        self, sources: Mapping[str, Table], validate: Callable[..., None]
    ) -> int:
        """Sync the given tables with their sources and return the resulting version.

        The store's ``validate`` callback checks the new files first. If the source is not
        file-based, posts are read before the other tables. An order's items and attributes are
        written before payment, so the later reads include them for every order seen as paid.
        """
        spark = self.folder.spark
        next_version = len(self.versions)
        copies = self.copies(next_version - 1)
        changed = {}
        validate(list(sources), is_in_unprocessed_file(*copies.values()))
        read_first = [
            name
            for name, table in sources.items()
            if name == "posts" and not table.paths
        ]
        with workspace(spark) as scratch:
            for names in (
                read_first,
                [name for name in sources if name not in read_first],
            ):
                old_copies = [
                    copies.get(name) or TableCopy(self.folder / name, name)
                    for name in names
                ]
                refreshes = [
                    partial(old.refreshed, sources[old.name], scratch)
                    for old in old_copies
                ]
                changed |= {
                    new.name: new for new in run_in_parallel(spark, *refreshes) if new
                }
        if not changed:
            return next_version - 1
        self._commit(next_version, "refreshed", changed)
        return next_version

    def overwrite(self, table: str, updates_df: DataFrame, version: int) -> None:
        """Replace rows by id with the materialized ``updates_df`` and commit as ``version + 1``.

        No change records are written, since they would retain the old values.
        """
        copy = self.copies(version)[table].overwritten(updates_df)
        self._commit(version + 1, "overwritten", {table: copy})

    def changes(self, table: str, versions: Iterable[int]) -> DataFrame:
        """Return the changes captured in these versions, excluding the table's initial load."""
        copies = filter(None, (self.copies(version).get(table) for version in versions))
        names = [copy.changes for copy in copies if copy.changes]
        return read_changes(self.folder / table, names, SCHEMAS[table])

    def _commit(
        self, version: int, label: str, changed: Mapping[str, TableCopy]
    ) -> None:
        previous = {
            name: replace(c, changes=None)
            for name, c in self.copies(version - 1).items()
        }
        tables = {name: copy.record() for name, copy in {**previous, **changed}.items()}
        self.versions.append(version, label, {"tables": tables})
