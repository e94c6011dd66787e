"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re
from random import Random

import pytest

from orderloom.llm import jobs
from orderloom.llm.decontamination import (
    ContainmentRule,
    find_contained_items,
    contamination_report,
)
from orderloom.operators import joins
from tests.compare import assert_same_rows, records, collect_sorted_tuples
from tests.llm.texts import (
    SCHEMA,
    run_spec,
    replace_random_words,
    assign_random_ids,
    make_edge_case_documents,
    make_random_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(rows, items, rule):
    def build_shingles(tokens, width):
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    max_containment = {}
    for doc_id, text in rows:
        doc_shingles = {
            width: build_shingles(tokenize(text), width)
            for width in range(1, rule.width + 1)
        }
        for item_id, item_text in items:
            if width := min(len(tokenize(item_text)), rule.width):
                item_shingles = build_shingles(tokenize(item_text), width)
                if 100 * (
                    overlap := len(item_shingles & doc_shingles[width])
                ) >= rule.percent * len(item_shingles):
                    pair = doc_id, item_id
                    max_containment[pair] = max(
                        max_containment.get(pair, 0), overlap / len(item_shingles)
                    )
    return sorted((*pair, containment) for pair, containment in max_containment.items())


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("rule", "broadcast"), [(ContainmentRule(), 10**6), (ContainmentRule(3, 50), 300)]
)
def test_containment_search_matches_brute_force(spark, monkeypatch, rule, broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast)
    rng = Random(rule.percent)
    boilerplate = make_random_text(rng, 8)
    questions = [
        make_random_text(rng, size) for size in (1, 2, 4, 5, 9, 14, 29, 36, 37, 70, 300)
    ]
    questions += [f"{boilerplate} {make_random_text(rng, 20)}" for _ in range(20)] + [
        f"{boilerplate} end"
    ]
    items = [
        *enumerate(questions),
        (3, questions[3]),
        (3, questions[7]),
        (90, None),
        (91, "?!"),
    ]
    items.append((92, "Où est l'école, s'il vous plaît ?"))

    def make_contaminated_text(question, prefix_length):
        quote = replace_random_words(
            rng, question, rng.randrange(2 + len(question) // 130)
        )
        return f"{make_random_text(rng, prefix_length)} {boilerplate}\n{quote}. {make_random_text(rng, 5)}"

    texts = [
        make_contaminated_text(question, 30) for question in questions for _ in range(5)
    ]
    texts += [
        f"{make_random_text(rng, 50_000)} {questions[5]}",
        " ".join(questions),
        *questions,
    ]
    texts += [None, "", "...", "OÙ EST L’ÉCOLE\ns’il vous PLAÎT"]
    rows = assign_random_ids(rng, texts)
    matches_df = find_contained_items(
        make_edge_case_documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        rule,
    )
    assert collect_sorted_tuples(matches_df) == brute_force_overlaps(rows, items, rule)


def test_handles_empty_items_or_documents(spark):
    docs_df, items_df = (
        spark.createDataFrame([(1, "a b c")], schema)
        for schema in (SCHEMA, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(contamination_report(docs_df, items_df.limit(0))) == [
        (1, False, 0, None, 0.0)
    ]
    assert contamination_report(docs_df.limit(0), items_df).isEmpty()


def test_job_output_matches_spec(spark, sources):
    expected = run_spec(
        sources["sf0.01"], "benchmark_contamination", "documents", "benchmark"
    )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        records(jobs.benchmark_contamination(spark, sources["sf0.01"])), expected
    )
