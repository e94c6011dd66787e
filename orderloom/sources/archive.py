"""Directory layout for a store's export runs, feeds and ledger.

::

    store=US/
        feeds/run=250101-06-00-00/feed=warehouse/part-00000000.csv
        revisions/  new versions of runs whose records were cleaned after publication
        ledger/     the versioned ledger
        runs/       a journal with one report per executed run
        work/       each run's backlog, instalments and ledger changes
        recalls/    markers for recalled runs
        replica/    an incrementally updated replica of the shop, and its change log
        backlog/    the pending lines, also updated incrementally
        snapshots/  snapshots of the shop's tables
        extracts/   standalone feeds and backfills
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.cluster.locations import Location
from orderloom.profiles import US, StoreProfile
from orderloom.sources.feed_files import parse_feed
from orderloom.sources.journal import Journal
from orderloom.sources.manifests import verify_integrity
from orderloom.sources.ranged import RangePartitionedTable
from orderloom.sources.replica import Replica
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.store import Store, read_store

# Marker file written alongside the feeds of a recalled run.
RECALLED_MARKER = "_RECALLED"


def format_run_timestamp(run_time: datetime) -> str:
    """Format a timestamp as a ``yyMMdd-HH-mm-ss`` run name."""
    return run_time.strftime("%y%m%d-%H-%M-%S")


def list_versions(folder: Location) -> list[Location]:
    """List the feed versions in a folder, oldest first. The last is the current version."""
    return [folder / name for name in folder.names()]


def next_version_path(folder: Location) -> Location:
    """Return the path for the next version, which supersedes all existing ones."""
    latest_version = max(
        (int(name.removeprefix("edition=")) for name in folder.names()), default=0
    )
    return folder / f"edition={latest_version + 1:06d}"


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``work`` names its working folder, or is None if the run was skipped."""

    run: str
    records_found: int
    lines_pending: int
    work: str | None = None

    @property
    def went_ahead(self) -> bool:
        """Whether enough lines were pending for the run to publish and record them."""
        return self.work is not None


@dataclass(frozen=True)
class RunFiles:
    """Staging locations that hold a run's results until they are published and committed."""

    backlog: Location
    draft: Location
    instalments: Location
    changes: Location


@dataclass(frozen=True)
class Archive:
    """A single store's partition of the archive at ``output``."""

    output: Location
    profile: StoreProfile

    @property
    def folder(self) -> Location:
        """The store's root folder."""
        return self.output / f"store={self.profile.code}"

    @property
    def ledger_folder(self) -> Location:
        """The folder containing the store's ledger."""
        return self.folder / "ledger"

    @property
    def ledger(self) -> RangePartitionedTable:
        """The store's ledger, which has no version until its first commit."""
        return RangePartitionedTable(
            self.ledger_folder, SCHEMAS["ledger"], ["order_id"]
        )

    @property
    def replica(self) -> Replica:
        """The shop replica maintained by incremental runs and streams."""
        return Replica(self.folder / "replica")

    @property
    def backlog_folder(self) -> Location:
        """The folder containing the persisted backlog."""
        return self.folder / "backlog"

    @property
    def catch_ups(self) -> "Archive":
        """A separate archive for publishing lines missed by a row-by-row exporter."""
        return Archive(self.output / "catch_up", self.profile)

    @property
    def journal(self) -> Journal:
        """The journal of reports for executed runs. Only the last run can be incomplete."""
        return Journal(self.folder / "runs")

    @property
    def snapshots_folder(self) -> Location:
        """The folder containing snapshots of the store's tables."""
        return self.folder / "snapshots"

    def extract_folder(self, name: str) -> Location:
        """Return the folder for a named extract, whose feeds are written outside a run."""
        return self.folder / "extracts" / name

    def feeds_folder(self, run: str) -> Location:
        """Return the folder where a run's feeds are published for downstream consumers."""
        return self.folder / "feeds" / f"run={run}"

    def current_feeds(self, run: str) -> Location:
        """Return the folder of a run's latest feed revision, or the original if there is none."""
        return [
            self.feeds_folder(run),
            *list_versions(self.folder / "revisions" / f"run={run}"),
        ][-1]

    def deliveries(self) -> dict[Location, list[Location]]:
        """Return all published feed folders, oldest first, keyed by the folder for new versions."""
        feeds, revisions, extracts = (
            self.folder / n for n in ("feeds", "revisions", "extracts")
        )
        versions = {
            revisions / n: [feeds / n, *list_versions(revisions / n)]
            for n in feeds.names()
        }
        for folder in (
            root / name for root in (revisions, extracts) for name in root.names()
        ):
            versions.setdefault(folder, list_versions(folder))
        return {
            folder: published for folder, published in versions.items() if published
        }

    def files_of(self, report: RunReport) -> RunFiles:
        """Return the staging locations of an executed run."""
        work = self.folder / "work" / report.work
        return RunFiles(
            work / "backlog", work / "draft", work / "instalments", work / "changes"
        )

    def runs(self) -> list[str]:
        """List executed runs, oldest first, including any that is incomplete."""
        return self.journal.labels()

    def has_run(self, run: str) -> bool:
        """Return whether the journal contains a run with this name."""
        return self.journal.find(run) is not None

    def published_runs(self) -> list[str]:
        """List the runs whose feeds are fully published."""
        return [run for run in self.runs() if self.current_feeds(run).exists()]

    def report(self, run: str) -> RunReport:
        """Load the report of an executed run."""
        return RunReport(**self.journal[self.journal.find(run)]["report"])

    def save_report(self, report: RunReport, expected_run_count: int) -> None:
        """Record a fully staged run in the journal. From here on it is always rolled forward.

        Fails unless the journal still has the ``expected_run_count`` runs seen when this one began.
        """
        self.journal.append(expected_run_count, report.run, {"report": asdict(report)})

    def recalled_runs(self) -> list[str]:
        """List the runs that have been recalled."""
        return (self.folder / "recalls").names()

    def is_recalled(self, run: str) -> bool:
        """Return whether the run has been recalled."""
        return (self.folder / "recalls" / run).exists()

    def mark_recalled(self, run: str) -> None:
        """Write markers that record a run's recall and tell consumers to ignore its feeds."""
        for marker in (
            self.folder / "recalls" / run,
            self.feeds_folder(run) / RECALLED_MARKER,
        ):
            if not marker.exists():
                marker.write_json({})

    def read_feed(self, feed: str, runs: Sequence[str]) -> DataFrame:
        """Read one feed across the given runs, adding ``run`` and ``feed`` columns."""
        return self.read_feeds([feed], runs)[0]

    def read_feeds(self, feeds: Sequence[str], runs: Sequence[str]) -> list[DataFrame]:
        """Read several feeds like ``read_feed``, raising if any file fails the integrity check."""
        run_folders = [self.current_feeds(run) for run in runs]
        folders = {
            feed: [folder / f"feed={feed}" for folder in run_folders] for feed in feeds
        }
        verify_integrity([folder for feed in feeds for folder in folders[feed]])
        return [
            parse_feed(folders[f], self.profile.layouts[f], ["run", "feed"])
            for f in feeds
        ]


def read_current_store(
    spark: SparkSession, source: str, archive: str | None, profile: StoreProfile = US
) -> Store:
    """Read the shop with the archive's committed ledger, as the next run would see it.

    Falls back to the shop's own ledger if no archive is given or it has no committed ledger.
    """
    store = read_store(spark, source)
    if archive is None:
        return store
    ledger = Archive(Location(spark, archive), profile).ledger
    return store.replace(ledger=ledger.state()) if ledger.exists() else store
