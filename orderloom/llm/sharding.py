"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in native Spark expressions.

A row's shard depends only on its key and the number of shards. When shards are added, rows move
only to the new shards, and only as many as are needed to keep the shards balanced.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import quoted, to_column

# The multiplier of the linear congruential generator in the published algorithm.
JUMP_MULTIPLIER = 2862933555777941757
# A key jumps about ln(n_shards) times. For 2**31 shards, exceeding this has probability < 1e-50.
MAX_JUMPS = 128
# Slots are numbered in slices of about this many rows, so that no task sorts a whole shard.
SLICE_ROWS = 128
MAX_SLICES_PER_SHARD = 1 << 20


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, interpreted as unsigned.

    The generator uses decimal arithmetic because Spark does not allow integer overflow.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("shards must be from 1 to 2**31 - 1")
    modulus = F.lit(str(2**64)).cast("decimal(20, 0)")

    def make_state(shard: Column, next_shard: Column, rng_state: Column) -> Column:
        return F.struct(
            shard.cast("bigint").alias("shard"),
            next_shard.cast("bigint").alias("next_shard"),
            rng_state.cast("decimal(20, 0)").alias("random"),
        )

    def advance_rng(rng_state: Column) -> Column:
        return (rng_state * JUMP_MULTIPLIER + 1) % modulus

    def jump(acc: Column, _: Column) -> Column:
        high_bits = F.call_function("div", acc["random"], F.lit(2**33))
        target = (acc["next_shard"] + 1) * (float(2**31) / (high_bits + 1))
        next_state = make_state(
            acc["next_shard"], F.floor(target), advance_rng(acc["random"])
        )
        return F.when(acc["next_shard"] < n_shards, next_state).otherwise(acc)

    initial = make_state(
        F.lit(0), F.lit(0), advance_rng(F.pmod(key.cast("decimal(20, 0)"), modulus))
    )
    steps = F.sequence(F.lit(1), F.lit(min(n_shards, MAX_JUMPS)))
    return F.aggregate(steps, initial, jump, lambda acc: acc["shard"].cast("int"))


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string so type widening moves no rows."""
    return jump_hash(F.xxhash64(to_column(key).cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of the key and the ``tie_break`` columns, so a shard is read in a
    deterministic pseudorandom order. For heavily skewed keys, pass ``tie_break`` columns that
    distinguish the rows. Duplicate rows each get a slot, rows with a null key share a shard, and
    existing ``shard`` or ``slot`` columns are replaced. Text length does not affect the assignment,
    and empty input returns no rows.
    """
    n_slices = min(MAX_SLICES_PER_SHARD, df.count() // (n_shards * SLICE_ROWS) + 1)
    sort_hash = F.xxhash64(F.lit("slot"), key, *tie_break)
    slice_col, offset_col = (f"_{uuid4().hex}" for _ in range(2))
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            slice_col: F.shiftright(sort_hash, 64 - n_slices.bit_length()),
        }
    )
    slice_sizes = sharded.groupBy("shard", slice_col).agg(
        F.count("*").alias(offset_col)
    )
    running_total = F.sum(offset_col).over(
        Window.partitionBy("shard").orderBy(slice_col)
    )
    offsets = slice_sizes.withColumn(offset_col, running_total - F.col(offset_col))

    slice_window = Window.partitionBy("shard", slice_col).orderBy(
        sort_hash, key, *tie_break
    )
    slot = F.col(offset_col) + F.row_number().over(slice_window) - 1
    numbered = sharded.join(offsets, ["shard", slice_col]).withColumn("slot", slot)
    other_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return numbered.select(*map(quoted, other_cols), "shard", "slot")


def moves(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows moved by resharding, with their old ``shard`` and new ``grown_shard``."""
    assignments = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            "grown_shard": shard_for_key(key, new_n_shards),
        }
    )
    return assignments.where(F.col("shard") != F.col("grown_shard"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with a sorted slot range per file."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
