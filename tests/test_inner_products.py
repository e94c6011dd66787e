"""Tests comparing per-user top-k inner product search with brute-force matrix multiplication."""

import numpy as np
import pytest

from orderloom.operators import inner_products
from orderloom.operators.inner_products import find_top_k_items
from tests.compare import collect_sorted_tuples

TOP_K = 5


def search(spark, user_vectors, item_vectors, biases, excluded_pairs):
    item_rows = zip(
        range(len(item_vectors)), item_vectors.tolist(), biases.tolist(), strict=True
    )
    return find_top_k_items(
        spark.createDataFrame(
            [*enumerate(user_vectors.tolist())], "user int, vector array<double>"
        ),
        spark.createDataFrame(
            [*item_rows], "item int, vector array<double>, bias double"
        ),
        spark.createDataFrame(excluded_pairs, "user int, item int"),
        TOP_K,
    )


def assert_exact_top_k(result, user_vectors, item_vectors, biases, excluded_pairs):
    scores, excluded_pairs, expected = (
        user_vectors @ item_vectors.T + biases,
        set(excluded_pairs),
        [],
    )
    for user, user_scores in enumerate(scores):
        candidates = [
            item
            for item in np.argsort(-user_scores, kind="stable")
            if (user, item) not in excluded_pairs
        ]
        expected += [
            (user, rank, item, user_scores[item])
            for rank, item in enumerate(candidates[:TOP_K], 1)
        ]
    np.testing.assert_allclose(
        collect_sorted_tuples(result.places), expected, atol=1e-12
    )
    assert [data_type for _, data_type in result.places.dtypes] == [
        "int",
        "int",
        "int",
        "double",
    ]


def test_top_k_handles_ties_zero_vectors_and_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "TILE_USERS", 16)
    rng = np.random.default_rng(0)
    user_vectors, item_vectors = (
        rng.integers(-2, 3, (count, 3)).astype(float) for count in (60, 300)
    )
    biases = rng.integers(-1, 2, len(item_vectors)).astype(float)
    # The item with the smallest norm ranks first on its bias alone.
    user_vectors[3], item_vectors[7], biases[7] = 0, 0, 9
    excluded_pairs = [
        (user, item)
        for user, count in enumerate((300, 297, 200))
        for item in range(count)
    ]
    excluded_pairs += [(9, 7), (9, 7), (9, 1000), (1000, 7), (None, 7), (9, None)]
    assert_exact_top_k(
        search(spark, user_vectors, item_vectors, biases, excluded_pairs),
        user_vectors,
        item_vectors,
        biases,
        excluded_pairs,
    )


def test_scored_fraction_decreases_as_long_tail_grows(spark):
    rng = np.random.default_rng(1)
    scored_fractions = []
    user_vectors = rng.normal(size=(50, 48))
    for n_items in (500, 8000):
        weights = rng.permutation(np.arange(1, n_items + 1) ** -0.5)
        item_vectors = rng.normal(size=(n_items, 48)) * weights[:, None]
        biases = weights**2
        result = search(spark, user_vectors, item_vectors, biases, [])
        assert_exact_top_k(result, user_vectors, item_vectors, biases, [])
        scored_fractions.append(result.share_scored)
    assert scored_fractions[1] < scored_fractions[0] / 4


@pytest.mark.parametrize(("n_users", "n_items"), [(0, 3), (3, 0)])
def test_top_k_is_empty_when_either_input_is_empty(spark, n_users, n_items):
    result = search(
        spark, np.ones((n_users, 2)), np.ones((n_items, 2)), np.zeros(n_items), []
    )
    assert (
        result.places.columns == ["user", "place", "item", "score"]
        and result.places.isEmpty()
    )
