"""Replay stored tables through a streaming job to backfill its state from a shop's history."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import stage
from orderloom.operators.joins import splittable_join
from orderloom.sources.store import Store
from orderloom.streaming.batches import read_stream

DEFAULT_NUM_BATCHES = 3


def replay_in_batches(
    store: Store,
    tables: Sequence[str],
    input_dir: Location,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Iterator[list[DataFrame]]:
    """Copy file-backed tables to ``input_dir`` in batches, yielding their streams after each batch.

    Every row is delivered exactly once, unchanged. Each batch takes the next row range of every
    file, which preserves arrival order.
    """
    staging_dir = input_dir.fresh("_waiting")

    def write_batches(table: str) -> None:
        df = _with_batch_index(store.table(table), num_batches)
        df.write.partitionBy("stretch").parquet((staging_dir / table).path)

    run_in_parallel(store.spark, *[partial(write_batches, table) for table in tables])
    for batch_index in range(num_batches):
        for table in tables:
            partition_dir = staging_dir / table / f"stretch={batch_index}"
            if not partition_dir.exists():
                store.table(table).limit(0).write.parquet(partition_dir.path)
            partition_dir.move_to((input_dir / table).fresh("delivery"))
        yield [read_stream(input_dir, table) for table in tables]


def _with_batch_index(df: DataFrame, num_batches: int) -> DataFrame:
    """Add a batch index, ``stretch``, that splits each file into ``num_batches`` equal ranges."""
    rows = df.select("*", "_metadata.file_path", "_metadata.row_index")
    row_counts = rows.groupBy("file_path").agg(F.count("*").alias("file_rows"))
    batch_index = F.floor(F.col("row_index") * num_batches / F.col("file_rows")).alias(
        "stretch"
    )
    return splittable_join(rows, stage(row_counts), ["file_path"]).select(
        *df.columns, batch_index
    )
