"""Tests for Bloom filters and their use in pre-filtering user and SKU lookups."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators import bloom
from orderloom.operators.bloom import BloomFilter
from orderloom.operators.joins import MAX_BROADCAST_IDS, IdFilter
from orderloom.plans.jobs import order_lines_us
from tests.compare import assert_same_rows, run_spec, records
from tests.costs import measure_cost
from tests.shop import make_large_shop


def hashes(spark, start, count):
    return spark.range(start, start + count, numPartitions=4).select(
        F.xxhash64("id").alias("id")
    )


def test_false_positive_rate_is_low_for_ten_million_sparse_ids(spark):
    count = 10_000_000
    id_filter = IdFilter.of(hashes(spark, 0, count), "id")
    assert (
        count > MAX_BROADCAST_IDS
        and id_filter.bloom.blocks.count() <= id_filter.bloom.size == 250_001
    )
    assert hashes(spark, 0, 200_000).where(id_filter.may_hold("id")).count() == 200_000
    assert (
        hashes(spark, count, 200_000).where(id_filter.may_hold("id")).count()
        < 0.005 * 200_000
    )


def test_filter_merges_adjacent_ids_to_stay_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 100)
    ids = spark.range(1_000_000)
    members = ids.where("id DIV 4096 % 10 = 0")
    bloom_filter = BloomFilter.of(members, "id", members.count())
    assert (
        bloom_filter.dropped_bits == 6
        and bloom_filter.blocks.count() <= bloom_filter.size <= 100
    )
    assert members.where(~bloom_filter.may_hold("id")).isEmpty()
    assert ids.where(bloom_filter.may_hold("id")).count() < 1.1 * members.count()


@pytest.mark.usefixtures("many_partitions")
def test_probe_uses_broadcast_join_without_shuffle(spark, capsys):
    bloom_filter = BloomFilter.of(hashes(spark, 0, 100), "id", 100).stored()
    spark.range(10).where(bloom_filter.may_hold(F.col("id") + 1)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and plan.count("Exchange") == 1


@pytest.mark.usefixtures("many_partitions")
def test_pending_orders_do_not_shuffle_unrelated_users_skus_or_referrals(
    spark, tmp_path
):
    def count_shuffled_rows(order_count):
        source = make_large_shop(order_count, pending=10).write(
            tmp_path / str(order_count)
        )
        lines = order_lines_us(spark, source)
        cost = measure_cost(spark, lines.collect)
        assert_same_rows(records(lines), run_spec(source, "order_lines_us"))
        return cost.rows_shuffled

    assert count_shuffled_rows(10_000) < 1.2 * count_shuffled_rows(1000) < 500
