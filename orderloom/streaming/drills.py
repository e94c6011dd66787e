"""A drill that shows on a shop's real tables that the streaming export survives a stop."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from orderloom.cluster.scratch import resolve_output_dir
from orderloom.defaults import RUN_TIME
from orderloom.ledger.state import StoredLedger
from orderloom.profiles import US
from orderloom.sources.archive import Archive, RunReport
from orderloom.sources.store import read_store
from orderloom.streaming.batches import drain
from orderloom.streaming.export import export_announced_orders, through_replica
from orderloom.streaming.replay import replay_in_batches


class PlannedStop(Exception):
    """Ends a stream on purpose."""


def stream_ledger_restart(spark: SparkSession, source: str) -> DataFrame:
    """Stop the stream between its first ledger commit and the batch's end, then finish it.

    Returns the final ledger, which should be as if the stream had never stopped.
    """
    store = read_store(spark, source)
    archive = Archive(resolve_output_dir(spark), US)
    stopped_runs = []

    def stop_once(report: RunReport) -> None:
        if report.went_ahead and not stopped_runs:
            stopped_runs.append(report.run)
            raise PlannedStop(report.run)

    shop = through_replica(lambda: store, archive)
    for (changes,) in replay_in_batches(
        store, ["order_changes"], archive.folder / "inbox"
    ):
        writer = export_announced_orders(
            changes, shop, archive, stop_once, lambda: RUN_TIME
        )
        try:
            drain(writer)
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
            drain(writer)
    return StoredLedger(archive, store).current()
