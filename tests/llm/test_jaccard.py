"""Test the n-gram Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from itertools import chain, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import jaccard, jobs
from orderloom.llm.jaccard import Similarity, jaccard_components, jaccard_join
from tests.compare import (
    assert_same_rows,
    spy_on_row_counts,
    records,
    collect_sorted_tuples,
)
from tests.llm.texts import (
    SCHEMA,
    run_spec,
    replace_random_words,
    assign_random_ids,
    make_edge_case_documents,
    make_random_text,
    words,
)


def build_shingle_sets(rows, similarity):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.width + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + similarity.width]) for start in starts
        }
    return shingle_sets


def brute_force_similar_pairs(shingle_sets, similarity):
    for a, b in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if overlap and 100 * overlap >= similarity.percent * union_size:
            yield a, b, overlap, overlap / union_size


def brute_force_clusters(rows, similarity):
    shingle_sets = build_shingle_sets(rows, similarity)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in brute_force_similar_pairs(shingle_sets, similarity):
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    )


def make_edge_case_texts(rng):
    base_text = make_random_text(rng, 120)
    boilerplate = make_random_text(rng, 40)
    long_text = make_random_text(rng, 30_000)
    revisions = [make_random_text(rng, 100)]
    for _ in range(25):
        revisions.append(replace_random_words(rng, revisions[-1], 1))
    return [
        *[replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(80)],
        *[
            f"{boilerplate} {make_random_text(rng, rng.randrange(12))}"
            for _ in range(60)
        ],
        *[make_random_text(rng, rng.randrange(1, 60), 2) for _ in range(80)],
        *revisions,
        *(
            long_text,
            replace_random_words(rng, long_text, 200),
            replace_random_words(rng, long_text, 3000),
        ),
        *(
            None,
            None,
            "",
            "",
            " \n\t",
            " \n\t",
            "One",
            "ONE ",
            "one two",
            "one\ttwo",
            "É",
            "é",
        ),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(5, 80), Similarity(2, 50)]
)
def test_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    rng = Random(similarity.percent)
    rows = assign_random_ids(rng, make_edge_case_texts(rng))
    components_df = jaccard_components(
        make_edge_case_documents(spark, rows), similarity
    )
    assert collect_sorted_tuples(components_df) == brute_force_clusters(
        rows, similarity
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("similarity", [Similarity(4, 85), Similarity(2, 50)])
def test_join_returns_each_similar_pair_once(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    rng = Random(similarity.percent)
    rows = assign_random_ids(rng, make_edge_case_texts(rng))
    shingle_sets = build_shingle_sets(rows, similarity)
    pairs = list(brute_force_similar_pairs(shingle_sets, similarity))
    canonical_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    members = sorted(
        (n, canonical_ids[text] if shingle_sets[n] else n, len(shingle_sets[n]))
        for n, text in rows
    )
    degrees = Counter(chain.from_iterable(pair[:2] for pair in pairs))

    result = jaccard_join(make_edge_case_documents(spark, rows), similarity)
    assert collect_sorted_tuples(result.members) == members
    assert collect_sorted_tuples(result.pairs) == [
        pair for pair in pairs if {*pair[:2]} <= {*canonical_ids.values()}
    ]
    assert collect_sorted_tuples(result.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in sorted(shingle_sets)
    ]


def test_similarity_threshold_is_inclusive(spark):
    a, b = words(Random(1), 23), words(Random(2), 23)
    rows = [(n, " ".join(tokens)) for n, tokens in enumerate([a, a[:20], b, b[:19]])]
    components_df = jaccard_components(
        spark.createDataFrame(rows, SCHEMA), Similarity(4, 85)
    )
    assert collect_sorted_tuples(components_df) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    steps = ("_pairs_with_leaders", "_pairs_across_groups")
    base_text = make_random_text(rng, 150)
    rows = [(doc_id, replace_random_words(rng, base_text, 1)) for doc_id in range(3000)]
    leader_pair_counts, cross_group_pair_counts = (
        spy_on_row_counts(monkeypatch, jaccard, step) for step in steps
    )
    components_df = jaccard_components(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, len(rows))
    ]
    assert sum(leader_pair_counts + cross_group_pair_counts) < 10 * len(rows)


def make_templated_texts(rng, n_texts, n_words, n_choices):
    """Generate texts from a fixed template in which every fifth word has `n_choices` options."""
    template = [
        words(rng, n_choices if position % 5 == 0 else 1) for position in range(n_words)
    ]
    return [" ".join(map(rng.choice, template)) for _ in range(n_texts)]


def test_join_finds_all_similar_pairs_in_templated_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 32)
    rng, similarity = Random(4), Similarity(4, 85)
    texts = [
        *make_templated_texts(rng, 300, 60, 2),
        *make_templated_texts(rng, 300, 90, 4),
    ]
    texts += [text.rsplit(" ", rng.randrange(15))[0] for text in texts[::2]]
    rows = assign_random_ids(rng, list(dict.fromkeys(texts)))
    expected = list(
        brute_force_similar_pairs(build_shingle_sets(rows, similarity), similarity)
    )
    assert len(expected) > 200
    assert (
        collect_sorted_tuples(
            jaccard_join(spark.createDataFrame(rows, SCHEMA), similarity).pairs
        )
        == expected
    )


def test_templated_texts_produce_few_candidate_pairs(spark, monkeypatch):
    n_docs = 16_000
    pairs_across_groups = jaccard._pairs_across_groups
    candidate_counts = []

    def spy_on_candidates(postings_df, similarity):
        pairs_per_key_df = postings_df.groupBy("key").agg(
            F.expr("count_if(early) * (count(*) - 1) / 2 AS pairs")
        )
        candidate_counts.append(pairs_per_key_df.agg(F.sum("pairs")).first()[0])
        return pairs_across_groups(postings_df, similarity)

    monkeypatch.setattr(jaccard, "_pairs_across_groups", spy_on_candidates)
    docs_df = spark.createDataFrame(
        enumerate(make_templated_texts(Random(5), n_docs, 60, 4)), SCHEMA
    )
    assert jaccard_components(docs_df, Similarity(4, 85)).count() == n_docs
    # Joining these texts on their rarest n-grams would generate each pair more than once on average.
    assert candidate_counts[0] < 0.05 * n_docs**2 / 2


def test_handles_empty_input(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    assert jaccard_components(docs_df).isEmpty()
    assert jaccard_join(docs_df).link_counts().isEmpty()


def test_job_output_matches_spec(spark, sources):
    expected = run_spec(sources["sf0.01"], "jaccard_groups", "documents")
    assert_same_rows(records(jobs.jaccard_groups(spark, sources["sf0.01"])), expected)
