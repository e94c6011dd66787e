"""Materialize intermediate results in shared scratch storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.cluster.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="orderloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, truncating its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, *figures: Column) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and return it with aggregate metrics observed along the way."""
    observation = Observation()
    metrics = {f"figure_{index}": metric for index, metric in enumerate(figures)}
    materialized = materialize(
        rows.observe(observation, *[m.alias(name) for name, m in metrics.items()])
    )
    return materialized, [observation.get[name] for name in metrics]


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, giving Spark accurate size statistics.

    This is faster than ``materialize`` for many narrow rows, and slower for few or wide ones.
    Iterative jobs need it because a checkpoint retains its plan's size estimate, which each
    self-join squares until computing the estimate takes longer than the job itself. The table is
    deleted when the application exits.
    """
    spark = rows.sparkSession
    return _stored(rows, Location(spark, get_scratch_dir(spark)).until_exit("stage"))


@dataclass(frozen=True)
class Workspace:
    """Temporary storage for the intermediate tables of a multi-step job."""

    folder: Location

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a Parquet table for the lifetime of the workspace."""
        return _stored(rows, self.folder)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Like ``keep``, but also clean up upstream shuffle files. Use for steps of large jobs."""
        conf = rows.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return self.keep(rows)
        finally:
            if previous_value != "true":
                conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace in the scratch directory.

    Use the module-level ``stage`` for results that must outlive it.
    """
    with Location(spark, get_scratch_dir(spark)).temporary("work") as temp_dir:
        yield Workspace(temp_dir)


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> Location:
    """Return the ``output`` location, defaulting to a unique path in the scratch directory."""
    if output is not None:
        return Location(spark, output)
    return Location(spark, get_scratch_dir(spark)).fresh("output")


def _stored(rows: DataFrame, folder: Location) -> DataFrame:
    path = folder.fresh("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
