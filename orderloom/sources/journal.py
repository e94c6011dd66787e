"""An append-only log of small records on shared storage, with optimistic concurrency control.

An entry's path depends only on its number, so two writers that start from the same state compete
for the same path and only one succeeds. No operation needs a directory listing of the entries.
"""

from bisect import bisect_left
from dataclasses import dataclass

from orderloom.cluster.locations import Location

_RECORD_FILENAME = "record.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits while this write is in progress."""


@dataclass(frozen=True)
class Journal:
    """A log whose entries are numbered from 0 and can be looked up by ``label``."""

    folder: Location

    def __len__(self) -> int:
        def is_missing(number: int) -> bool:
            return not self._entry(number).exists()

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound), True, bound // 2, bound - 1, key=is_missing)

    def __getitem__(self, number: int) -> dict:
        entry = self._entry(number if number >= 0 else len(self) + number)
        if not entry.exists():
            raise IndexError(f"{self.folder.path} has no entry {number}")
        return (entry / _RECORD_FILENAME).read_json()["record"]

    def labels(self) -> list[str]:
        """Return all labels, oldest first. This reads every entry."""
        return [record["label"] for record in self]

    def find(self, label: str) -> int | None:
        """Return the number of the first entry with this label, or None."""
        for number in map(int, (self.folder / "labels" / label).names()):
            if self._entry(number).exists() and self[number]["label"] == label:
                return number
        return None

    def append(self, number: int, label: str, record: dict) -> None:
        """Append an entry, where ``number`` is the journal length the caller's work is based on.

        An entry is a directory, because a rename may overwrite a file but never a non-empty
        directory. The entry is read back to check which writer's rename succeeded.
        """
        (self.folder / "labels" / label / f"{number:010d}").make_folder()
        entry = self._entry(number)
        staging_dir = self.folder.fresh("_draft")
        (staging_dir / _RECORD_FILENAME).write_json(
            {"writer": staging_dir.name, "record": {"label": label, **record}}
        )
        try:
            staging_dir.move_to(entry)
        except OSError:
            if not entry.exists():
                raise
        if (entry / _RECORD_FILENAME).read_json()["writer"] != staging_dir.name:
            raise ConcurrentWriteError(
                f"another writer has added to {self.folder.path} meanwhile"
            )

    def _entry(self, number: int) -> Location:
        return self.folder / f"{number:010d}"
