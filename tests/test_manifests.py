"""Tests for file size limits, manifests and archive verification. All corruption is synthetic."""

import csv
import io
import json
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest
from orderloom.cluster.locations import Location
from orderloom.profiles import US
from orderloom.sources import feed_files
from orderloom.sources.feed_files import read_feed, read_records_by_file
from tests.compare import records, collect_sorted_tuples
from tests.costs import measure_cost, read_file_contents


def stage_and_verify_feed(spark, staging_dir, row_count, limit):
    """Stage a feed with the row number in every field, verify its files, and return the cost."""
    layout = US.layouts["merchant"]
    staging_location = Location(spark, str(staging_dir))
    field_exprs = [f"lpad(id, 9, '0') AS {field.name}" for field in layout]
    feeds = {
        "merchant": spark.range(row_count).selectExpr(
            "id AS order_item_id", *field_exprs
        )
    }
    profile = replace(US, max_file_bytes=limit)
    cost = measure_cost(
        spark, lambda: feed_files.stage_feeds(feeds, profile, staging_location)
    )
    actual_rows = []
    for _, content in sorted(read_file_contents(staging_dir, "*.csv").items()):
        header, *rows = csv.reader(io.StringIO(content.decode(), newline=""))
        assert len(content) <= limit and header == [field.header for field in layout]
        actual_rows += rows
    assert actual_rows == [
        [f"{row_number:09d}"] * len(layout) for row_number in range(row_count)
    ]
    return cost


def test_multi_file_feed_is_shuffled_and_written_once(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    cost = stage_and_verify_feed(spark, tmp_path / "draft", 80_000, limit=24 << 20)
    assert max(cost.rows_shuffled, cost.rows_written) < 1.1 * 80_000


def test_splitting_feed_into_small_files_adds_one_shuffle(spark, tmp_path):
    cost = stage_and_verify_feed(spark, tmp_path / "draft", 2000, limit=50_000)
    assert max(cost.rows_shuffled, cost.rows_written) < 2.1 * 2000
    assert len(read_file_contents(tmp_path, "*.csv")) < 20


def test_reads_multiline_values_spanning_input_splits(spark, spark_settings, tmp_path):
    values = ["plain", '""\r\n' * 900, "\r\n" * 2000, '"",""', "", "x\r\n" * 3] * 5
    csv_records = [
        f'"{row_number}","{value}"' for row_number, value in enumerate(values)
    ]
    Path(tmp_path, "one.csv").write_bytes(
        "".join(f"{record}\r\n" for record in csv_records).encode()
    )
    spark_settings({"spark.sql.files.maxPartitionBytes": "1001"})
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
    records_df = read_records_by_file(spark, [str(tmp_path)])
    assert collect_sorted_tuples(records_df, "number", "record") == list(
        enumerate(csv_records)
    )


def test_reads_small_files_without_shuffle_and_handles_mixed_file_sizes(
    spark, spark_settings, tmp_path, capsys
):
    values = ["é😀", '""\r\n', "\r\n\r\n", '"",""', "", "\r", "\n"]
    expected = []
    for filename, repeats in (("a large+1.csv", 50), ("a small+1.csv", 1)):
        csv_records = [
            f'"{row_number}","{value}"'
            for row_number, value in enumerate(values * repeats)
        ]
        Path(tmp_path, filename).write_bytes(
            "".join(f"{record}\r\n" for record in csv_records).encode()
        )
        expected += [
            (f"file:{tmp_path / filename}", *indexed_record)
            for indexed_record in enumerate(csv_records)
        ]
    records_df = read_records_by_file(spark, [str(tmp_path)])
    records_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_tuples(records_df) == expected
    spark_settings({"spark.sql.files.maxPartitionBytes": "500b"})
    assert (
        collect_sorted_tuples(read_records_by_file(spark, [str(tmp_path)])) == expected
    )
    assert read_records_by_file(spark, []).isEmpty()
