"""Test list decoding and the embedding similarity join against brute-force references."""

import numpy as np
import pytest

from orderloom.llm import embeddings, jobs
from orderloom.llm.embeddings import embedding_components
from orderloom.llm.product_code import ProductCode
from tests.compare import spy_on_row_counts, collect_sorted_tuples
from tests.llm.texts import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(rows, threshold):
    valid_vectors = {
        vec_id: (l2_normalize(np.array(vector, np.float32).astype(float)), label)
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    }
    neighbors = {vec_id: set() for vec_id, _, _ in rows}
    clusters = {vec_id: {vec_id} for vec_id in neighbors}
    for a, (x, label) in valid_vectors.items():
        for b, (y, other_label) in valid_vectors.items():
            if (
                a != b
                and label == other_label
                and len(x) == len(y)
                and x @ y >= threshold
            ):
                neighbors[a].add(b)
                if b not in clusters[a]:
                    clusters |= dict.fromkeys(
                        merged := clusters[a] | clusters[b], merged
                    )
    return [
        (n, len(neighbors[n]), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(neighbors)
    ]


def test_decode_returns_exactly_the_filters_meeting_the_threshold():
    code = ProductCode.draw(dimensions=16, vectors=10, filters=24, seed=0)
    unit_vectors = l2_normalize(np.random.default_rng(1).standard_normal((12, 16)))
    row_indices, filter_ids = code.decode(unit_vectors)
    for row_index, vector in enumerate(unit_vectors):
        a, b, c = vector @ code.codebooks
        dot_products = np.add.outer(np.add.outer(a, b), c).ravel()
        threshold = min(code.height, np.partition(dot_products, -24)[-24])
        assert (
            sorted(filter_ids[row_indices == row_index])
            == np.flatnonzero(dot_products >= threshold).tolist()
        )


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(3, 10**3), (64, 10**4), (768, 10**8)]
)
def test_pairs_at_the_threshold_share_a_filter(dimensions, vectors):
    rng = np.random.default_rng(2)
    code = ProductCode.draw(dimensions, vectors, 24, seed=0)
    n_colliding_pairs = 0
    for _ in range(10):
        unit_vectors = l2_normalize(rng.standard_normal((200, dimensions)))
        a, b = (
            code.decode(side)
            for side in (unit_vectors, make_vectors_at_cosine(rng, unit_vectors, 0.98))
        )
        n_colliding_pairs += len(
            {row for row, _ in {*zip(*a, strict=True)} & {*zip(*b, strict=True)}}
        )
    assert n_colliding_pairs >= 0.999 * 2000


@pytest.mark.usefixtures("many_partitions")
def test_link_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_VECTORS", 16)
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.standard_normal((40, 32)))
    cosines = rng.uniform(0.985, 1, (300, 1))
    clustered = make_vectors_at_cosine(
        rng, np.repeat(centroids[:2], 150, axis=0), cosines
    )
    neighbors = make_vectors_at_cosine(
        rng, np.repeat(centroids, 3, axis=0), rng.uniform(0.97, 1, (120, 1))
    )
    chain = [centroids[1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    vectors = [
        (vector.tolist(), 0)
        for vector in (*centroids, *clustered, *neighbors * 1e20, *chain)
    ]
    vectors += [(clustered[0].tolist(), label) for label in (0, 0, 0, 1, 1, None, None)]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    vectors += [
        (vector, 0) for vector in (*invalid, *invalid, [-1.0, 0.0], [-2.0, 0.1], [-3.0])
    ]
    ids = (rng.permutation(len(vectors)) * 2**33 - 2**40).tolist()
    rows = [(vec_id, *vector) for vec_id, vector in zip(ids, vectors, strict=True)]

    vectors_df = spark.createDataFrame([*rows, *rows[:5], (None, *vectors[0])], SCHEMA)
    assert collect_sorted_tuples(
        embedding_components(with_conflicting_columns(vectors_df))
    ) == brute_force_clusters(rows, 0.98)


def test_near_duplicate_cluster_is_counted_without_tiling(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_row_counts = spy_on_row_counts(monkeypatch, embeddings, "_seats")
    centroid = l2_normalize(rng.standard_normal((1, 32)))
    near_duplicates = make_vectors_at_cosine(
        rng, np.repeat(centroid, 10_000, axis=0), 0.997
    ).tolist()
    vectors_df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(near_duplicates)], SCHEMA
    )
    counts_df = (
        embedding_components(vectors_df).groupBy("n_links", "component_id").count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (9999, 0, 10_000)
    ] and tile_row_counts == [0]


def test_anisotropic_vectors_have_few_collisions_and_high_recall(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(5)
    assign_tiles = embeddings._seats
    collision_counts = []
    direction = np.repeat(l2_normalize(rng.standard_normal((1, 64))), 3000, axis=0)
    base_vectors = make_vectors_at_cosine(rng, direction, 0.75**0.5)
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors[:1000], 0.98001)]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")

    def spy_on_collisions(memberships_df, cliques):
        collision_counts.append(memberships_df.selectExpr("sum(size - 1)").first()[0])
        return assign_tiles(memberships_df, cliques)

    monkeypatch.setattr(embeddings, "_seats", spy_on_collisions)
    components_df = jobs.embedding_groups(spark, str(tmp_path))
    assert components_df.where("component_id = vec_id - 3000").count() >= 990
    assert collision_counts[0] < 150 * len(rows)


def test_projected_anisotropic_vectors_have_low_filter_collision_rate():
    rng = np.random.default_rng(6)
    radius = embeddings.MIN_RADIUS
    direction = np.repeat(l2_normalize(rng.standard_normal((1, 64))), 1000, axis=0)
    sample = make_vectors_at_cosine(rng, direction, 0.75**0.5)
    code = ProductCode.draw(65, 40_000, round(24 / radius**2), seed=0)
    batches = np.split(
        embeddings._project_to_sphere(sample - sample.mean(axis=0), radius), 5
    )
    _, bucket_sizes = np.unique(
        np.hstack([code.decode(batch)[1] for batch in batches]), return_counts=True
    )
    assert bucket_sizes @ (bucket_sizes - 1) < 0.02 * len(sample) ** 2


def test_handles_empty_input(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).isEmpty()
