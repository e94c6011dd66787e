"""Tests for the command-line interface."""

import pytest

from orderloom.cli import discover_jobs, main
from tests.compare import collect_sorted_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_writes_result(spark, sources, tmp_path):
    options = {
        "output": tmp_path,
        "run-time": "2025-02-03T04:05:06",
        "result": tmp_path / "result",
    }
    main(
        [
            "export_run_ca",
            sources["small"],
            *[f"--{name}={v}" for name, v in options.items()],
        ]
    )
    assert (
        tmp_path / "store=CA" / "feeds" / "run=250203-04-05-06" / "feed=payments"
    ).is_dir()
    assert collect_sorted_tuples(spark.read.parquet(str(options["result"]))) == [
        (101, "WCA-101", "wc-processing", 4, 3, 1, 3),
        (102, "WCA-102", "wc-completed", 0, 0, 1, 2),
        (103, "WCA-103", "wc-pending", 0, 0, 0, 0),
    ]


def test_rejects_unknown_store(capsys):
    with pytest.raises(SystemExit):
        main(["ledger_audit", "anywhere", "--profile", "MX"])
    assert "unknown store 'MX'" in capsys.readouterr().err
