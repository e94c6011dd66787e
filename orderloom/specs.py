"""DuckDB SQL specs that define the expected output of each job with an exact result.

Specs live in the ``sql`` folder next to the job's code. They favour readability over speed, never
run in production, and serve as the reference in tests. A spec reads the shop's tables and the
specs listed in its ``-- uses:`` line. A ``{{name}}`` placeholder inlines the named spec as a
subquery, so that it reads any tables redefined in the enclosing scope.
"""

import re
from pathlib import Path

# Expressions shared across specs. Arguments must be column names or numbers.
SQL_MACROS = {
    "as_id": "CASE WHEN regexp_full_match({0}, '[0-9]{{1,18}}') THEN TRY_CAST({0} AS BIGINT) END",
    "is_number": "coalesce(regexp_full_match({0}, '-?[0-9]{{1,12}}(\\.[0-9]{{1,14}})?'), false)",
    "as_number": "CASE WHEN is_number({0}) THEN TRY_CAST({0} AS DECIMAL(18, 4)) END",
    "exact_sum": "CAST(coalesce(sum({0}), 0) AS DECIMAL(28, 4))",
    "is_paid": "({0} IN ('wc-processing', 'wc-completed'))",
    # Extracts the months (1) or the bonus (2) from a SKU's terms.
    "term": """coalesce(TRY_CAST(regexp_extract(split_part(split_part({0}, '/', 2), 'm+', {1}),
        '^([0-9]{{1,9}})([^0-9]|$)', 1) AS INTEGER), 0)""",
    # Reduces a list of [months, bonus] to the counters [order_qty, processed_qty, remaining_qty].
    "after_instalments": """list_reduce(list_prepend({0}, coalesce({1}, [])), lambda state, terms:
        CASE WHEN state IS NULL THEN [terms[1] + terms[2], 1, terms[1] + terms[2] - 1]
             WHEN state[2] + 1 = terms[1] THEN [state[1], state[2] + 1 + terms[2], 0]
             ELSE [state[1], state[2] + 1, state[3] - 1] END)""",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w., ]+)\)")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_NESTED_SPEC_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return {file.stem for file in Path(__file__).parent.glob("*/sql/*.sql")}


def build_spec_sql(name: str) -> str:
    """Build a single query over the shop's tables, with the spec and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (file,) = Path(__file__).parent.glob(f"*/sql/{cte_name}.sql")
        sql = file.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            _NESTED_SPEC_PATTERN.sub(
                lambda match: f"({build_spec_sql(match[1])})", _expand_macros(sql)
            ),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _expand_macros(
            SQL_MACROS[match[1]].format(*match[2].split(", "))
        ),
        sql,
    )
