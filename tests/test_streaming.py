"""Test streaming jobs one micro-batch at a time, stopping and restarting after each."""

from datetime import datetime, timedelta
from itertools import count

import pytest

from orderloom.cluster.locations import Location
from orderloom.export.jobs import recall_export
from orderloom.sources.store import read_store
from orderloom.streaming import jobs
from orderloom.streaming.replay import replay_in_batches
from tests.compare import records, collect_sorted_tuples
from tests.shop import write_table

PROCESSING = "wc-processing"


def day(offset_days: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset_days)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_replay_delivers_rows_exactly_once_in_order(spark, sources, folder):
    store = read_store(spark, sources["odd"])
    expected = store.order_changes.collect()
    reader = spark.read.option("recursiveFileLookup", True)
    snapshots = [
        reader.parquet((folder / "order_changes").path).collect()
        for _ in replay_in_batches(store, ["order_changes"], folder)
    ]
    assert len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == len(expected)
    for snapshot in snapshots:
        assert sorted(snapshot, key=repr) == sorted(expected[: len(snapshot)], key=repr)
