"""Helpers for comparing results with expected values and SQL specs."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType

import duckdb
from pyspark.sql import DataFrame

from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.store import get_table_path
from orderloom.specs import build_spec_sql


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_spec(source: str, spec: str) -> list[dict]:
    """Run the named SQL spec against a folder of shop tables and return its rows."""
    return run_sql(source, build_spec_sql(spec))


def run_sql(source: str, sql: str) -> list[dict]:
    """Run a DuckDB query against a folder of shop tables and return its rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(get_table_path(source, table)).create_view(table)
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows, duplicate counts, columns and types match, ignoring row order."""
    actual_rows = Counter(map(repr, actual))
    expected_rows = Counter(map(repr, expected))
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra {sorted(extra)[:3]}, missing {sorted(missing)[:3]}"


def run_jobs_concurrently(
    request, run_job: Callable[[object, str], object]
) -> Iterator[dict]:
    """Yield ``run_job(job, source)`` futures for the selected tests in a fixture's module.

    Jobs run a few at a time, because a single job on small tables leaves most cores idle.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["job"], test.callspec.params["source"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def spy_on_row_counts(monkeypatch, module: ModuleType, name: str) -> list[int]:
    """Patch a module's function and return a list that records the row count of each result."""
    counts, original = [], getattr(module, name)

    def spy(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, name, spy)
    return counts
