"""Measure an action's cost from Spark task metrics and the files it opens."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.sources.ranged import RangedRows


@dataclass(frozen=True)
class Cost:
    rows_read: int
    rows_shuffled: int
    rows_written: int
    # Number of distinct files opened in range-partitioned tables.
    files: int


def measure_cost(spark: SparkSession, action: Callable[[], object]) -> Cost:
    """Run the action and sum the metrics of the stages it triggered."""
    context = spark.sparkContext._jsc.sc()
    opened_paths = set()
    original_read = RangedRows._read

    def spy_read(table, files):
        opened_paths.update(file.path for file in files)
        return original_read(table, files)

    first_stage_id = context.dagScheduler().nextStageId()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RangedRows, "_read", spy_read)
        action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids
    ]
    return Cost(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        len(opened_paths),
    )


def read_file_contents(folder: str | Path, pattern: str = "*") -> dict[Path, bytes]:
    """Read all matching files under a folder, so tests can verify that an action changed none."""
    return {
        file: file.read_bytes()
        for file in Path(folder).rglob(pattern)
        if file.is_file()
    }
