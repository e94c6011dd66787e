"""Test jump consistent hashing against the published algorithm, and slot assignment."""

import zlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs, sharding
from orderloom.llm.corpus import read_table
from orderloom.llm.sharding import assign_shards, jump_hash, moves, write_shards
from tests.compare import collect_sorted_tuples
from tests.llm.texts import SCHEMA, with_conflicting_columns


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_jump_hash_matches_reference_implementation(spark):
    rng = Random(1)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.randrange(-(2**63), 2**63) for _ in range(500)],
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    result_df = keys_df.select(
        "key", *[jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts]
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (key, *[reference_jump_hash(key, n) for n in shard_counts]) for key in keys
    )


def test_resharding_moves_rows_evenly_to_new_shards_only(spark):
    moved_counts = dict(
        collect_sorted_tuples(
            moves(spark.range(20_000), 8, 10, "id").groupBy("grown_shard").count()
        )
    )
    assert moved_counts == {
        8: pytest.approx(2000, rel=0.08),
        9: pytest.approx(2000, rel=0.08),
    }


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_are_sharded_and_written_in_slot_order(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 4)
    rows = [(n if n % 3 else 7, f"text {n}") for n in range(300)]
    rows += [(None, "no id"), (None, None), (1, ""), (1, ""), (2, "long " * 100_000)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "slot", F.lit("x")
    )
    sharded_df = assign_shards(docs, 5, tie_break=["text"])
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"]
    assert sorted(
        collect_sorted_tuples(sharded_df, "doc_id", "text"), key=str
    ) == sorted(rows, key=str)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {n for n, _ in rows}
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        tables = [
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("*.parquet"))
        ]
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == list(range(len(slots)))
    assert assign_shards(docs.limit(0), 5).isEmpty()


def test_manifest_reports_document_metadata_and_shard_assignments(spark, sources):
    docs = collect_sorted_tuples(
        read_table(spark, sources["sf0.01"], "documents"), "doc_id", "text"
    )
    manifest = collect_sorted_tuples(jobs.shard_manifest(spark, sources["sf0.01"]))
    assert [row[:4] for row in manifest] == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in docs
    ]
    assert_contiguous_slots(row[4:6] for row in manifest)
    assert {row[4] for row in manifest} == set(range(8))
    assert {
        new_shard for *_, shard, _, new_shard in manifest if new_shard != shard
    } == {8}


def test_manifest_distributes_hot_key_within_its_shard(spark, tmp_path):
    rows = [(n if n % 3 else None, f"text {n}") for n in range(3000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assignments = collect_sorted_tuples(
        jobs.shard_manifest(spark, str(tmp_path)), "doc_id", "shard", "slot"
    )
    assert_contiguous_slots(assignment[1:] for assignment in assignments)
    hot_key_slots = [slot for doc_id, _, slot in assignments if doc_id is None]
    assert len(hot_key_slots) == 1000 and max(hot_key_slots) - min(hot_key_slots) > 1100
