"""Helpers for building test corpora. All texts are synthetic, mostly from random words."""

from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.specs import build_spec_sql

SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "rows",
        "row",
        "key",
        "size",
        "start",
        "digest",
        "words",
        "hash",
        "width",
        "group",
    ),
    *(
        "component_id",
        "n_tokens",
        "epoch",
        "weight",
        "label",
        "statistics",
        "item_id",
        "a.b",
    ),
)


def words(rng: Random, num_words: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(num_words)]


def make_random_text(rng: Random, num_words: int, vocab_size: int = 10**6) -> str:
    return " ".join(words(rng, num_words, vocab_size))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = make_random_text(rng, 1)
    return " ".join(tokens)


def assign_random_ids(rng: Random, texts: list) -> list[tuple]:
    """Pair each text with a unique random ID. IDs are sparse, unordered and may be negative."""
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    return list(zip(ids, texts, strict=True))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_edge_case_documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from the rows, with edge cases added.

    Adds duplicate rows, null and empty texts for an existing ID, a null ID and conflicting columns.
    """
    existing_id = next(doc_id for doc_id, text in rows if text)
    edge_cases = [*rows[:3], (existing_id, None), (existing_id, ""), (None, rows[0][1])]
    return with_conflicting_columns(spark.createDataFrame([*rows, *edge_cases], SCHEMA))


def run_spec(data_dir: str, spec_name: str, *tables: str) -> list[dict]:
    """Run the named SQL spec in DuckDB on the tables in `data_dir` and return rows as dicts."""
    with duckdb.connect() as conn:
        for table in tables:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.execute(build_spec_sql(spec_name))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]
