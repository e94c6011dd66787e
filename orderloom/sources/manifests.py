"""Manifests and file integrity checks for published feeds.

A delivery is a directory of feeds that were published together: a run, or a version of an extract.
Its manifest lists each file's size, record count and SHA-256, which consumers can verify with any
tool. Checksums are computed on the executors; the driver collects one row per file.
"""

import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.locations import Location

# The JSON manifest. It becomes visible together with all the files that it lists.
COMPLETE_MARKER = "_COMPLETE"

MISSING = "missing"
CHANGED = "changed"
EXTRA = "extra"

_PARTITION_SUFFIX_PATTERN = re.compile(r"/feed=[^/]*(/period=[^/]*)?$")


class FeedIntegrityError(OSError):
    """Raised when a feed's files do not match the published manifest."""


class FeedFile(NamedTuple):
    """A published file. ``record_bytes`` is its size without the header."""

    path: str
    size: int = 0
    records: int = 0
    record_bytes: int = 0
    sha256: str | None = None


def write_manifest(delivery: Location, files: Sequence[FeedFile]) -> None:
    """Write a manifest of ``files``, whose paths are relative to the delivery directory."""
    (delivery / COMPLETE_MARKER).write_json(
        {"files": [file._asdict() for file in sorted(files)]}
    )


def read_manifest(delivery: Location) -> list[FeedFile]:
    """Return a delivery's files sorted by name, with absolute paths."""
    root = delivery.uri
    entries = (delivery / COMPLETE_MARKER).read_json()["files"]
    return [
        FeedFile(**file)._replace(path=f"{root}/{file['path']}") for file in entries
    ]


def read_binary_files(folders: Sequence[Location], **options: object) -> DataFrame:
    """Read ``path``, ``length`` and ``content`` of each non-empty file under ``folders``."""
    paths = [folder.path for folder in folders]
    return folders[0].spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, **options
    )


def inspect_files(folders: Sequence[Location]) -> dict[FeedFile, str | None]:
    """Check deliveries, or their feed or period partitions, for missing, changed or extra files.

    Intact files map to None. An unreadable file or manifest is reported as changed.
    """
    findings = {}

    @cache
    def load_manifest(delivery: Location) -> list[FeedFile]:
        try:
            return read_manifest(delivery)
        except (Py4JJavaError, ValueError, KeyError, TypeError):
            marker = delivery / COMPLETE_MARKER
            findings[FeedFile(marker.uri)] = CHANGED if marker.exists() else MISSING
            return []

    expected_files = []
    for folder in folders:
        files = load_manifest(
            Location(folder.spark, _PARTITION_SUFFIX_PATTERN.sub("", folder.path))
        )
        prefix = f"{folder.uri}/"
        expected_files += [file for file in files if file.path.startswith(prefix)]
    checksums = _compute_checksums(
        folders, max((file.size for file in expected_files), default=0)
    )
    for file in expected_files:
        if file.path not in checksums:
            findings[file] = MISSING
        else:
            findings[file] = (
                None if checksums.pop(file.path) == file.sha256 else CHANGED
            )
    return findings | {FeedFile(path): EXTRA for path in checksums}


def verify_integrity(folders: Sequence[Location]) -> None:
    """Raise ``FeedIntegrityError`` unless the files in ``folders`` match their manifests."""
    for file, finding in inspect_files(folders).items():
        if finding:
            raise FeedIntegrityError(f"{finding} file {file.path}")


def _compute_checksums(
    folders: Sequence[Location], max_bytes: int
) -> dict[str, str | None]:
    """Return each CSV file's SHA-256, or None if it is empty, unreadable or over ``max_bytes``."""
    folders = [folder for folder in folders if folder.exists()]
    if not folders:
        return {}
    files = read_binary_files(
        folders,
        pathGlobFilter="*.[cC][sS][vV]",
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
    )
    existing_paths = [
        unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()
    ]
    checksums_df = files.where(F.col("length") <= max_bytes).select(
        "path", F.sha2("content", 256)
    )
    return dict.fromkeys(existing_paths) | dict(checksums_df.collect())
