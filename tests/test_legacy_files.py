"""Tests for importing a legacy row-by-row exporter's files. Files and corruption are synthetic."""

import pytest

from orderloom.cluster.locations import Location
from orderloom.export.jobs import import_old_feeds
from orderloom.profiles import US
from orderloom.sources.feed_files import format_header
from orderloom.sources.versioned import VersionedTable
from tests.compare import collect_sorted_tuples


def record(feed, invoice_no, extra_fields=()):
    values = ["day", invoice_no, *[""] * (len(US.layouts[feed]) - 2), *extra_fields]
    return '"' + '","'.join(values) + '"\r\n'


def header(feed):
    return format_header(US.layouts[feed]) + "\r\n"


@pytest.mark.parametrize("block_bytes", ["128m", "300"])
def test_records_are_accepted_or_quarantined(
    spark, spark_settings, tmp_path, block_bytes
):
    merchant_records = [
        record("merchant", 'a "quoted", é\r\nline'),
        record("merchant", "ragged", [""]),
        record("merchant", "long", ["x"]),
        record("merchant", 'ends"\r\nearly'),
        record("merchant", "last"),
    ]
    files = {
        "a.csv": header("merchant") + "".join(merchant_records) + "\n",
        "deep/b.csv": header("payments") + record("payments", "p", [""]) + '"day","cut',
        "c.csv": header("warehouse") + record("warehouse", "w"),
        "feed=merchant/d.csv": header("warehouse")
        + record("warehouse", "misfiled")
        + "\n",
        "e.txt": "no feed at all",
    }
    for relative_path, content in files.items():
        (tmp_path / "old" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "old" / relative_path).write_bytes(content.encode())
    spark_settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    import_old_feeds(spark, str(tmp_path / "old"), str(tmp_path))

    def collect_table(table_name, *columns):
        df = VersionedTable(
            Location(spark, str(tmp_path / "old_feeds" / table_name))
        ).read()
        return [
            (path.rpartition("/")[2], *values)
            for path, *values in collect_sorted_tuples(df, "file", *columns)
        ]

    assert collect_table("merchant", "position", "invoice_no") == [
        ("a.csv", 1, 'a "quoted", é\r\nline'),
        ("a.csv", 2, "ragged"),
        ("a.csv", 6, "last"),
    ]
    assert collect_table("warehouse", "position", "invoice_no") == [("c.csv", 1, "w")]
    assert collect_table("payments") == []
    assert collect_table("quarantine", "position", "reason") == [
        ("a.csv", 3, "fields"),
        ("a.csv", 4, "fields"),
        ("a.csv", 5, "no_opening_quote"),
        ("b.csv", 1, "fields"),
        ("b.csv", 2, "cut_off"),
        ("e.txt", 0, "wrong_header"),
        ("d.csv", 0, "wrong_header"),
        ("d.csv", 1, "wrong_header"),
    ]
    assert {("a.csv", '"day","ends"'), ("b.csv", '"day","cut')} <= {
        *collect_table("quarantine", "text")
    }
