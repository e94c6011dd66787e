"""Find near-duplicate embeddings: join on spherical-cap filters, then verify by cosine similarity.

Identical vectors are deduplicated first, and only ids are shuffled until the filters shared by
multiple vectors are known. The vectors in each such filter are compared in tiles of bounded size.
A tile returns link counts and a spanning forest, never individual pairs.

A large cluster of near-duplicates would still need a quadratic number of tiles. However, by the
triangle inequality, all vectors within half the threshold angle of a centroid are linked to each
other. Link counts in such a clique are derived from its size, and its members are only compared
with vectors outside it.

Filters assume uniformly distributed vectors, but model embeddings are often anisotropic. For such
labels, vectors are first centred on their mean and projected onto the sphere. This also moves
similar vectors apart, so they are assigned more filters. Cosine similarity is always computed on
the original vectors.
"""

import math
import operator
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace, stage, workspace
from orderloom.llm.arrays import (
    list_lengths,
    list_values,
    mix64,
    lengths_to_offsets,
    owners,
    run_start_mask,
    to_list_array,
)
from orderloom.llm.corpus import deduplicate_by_id
from orderloom.llm.graph import link_components, find_local_roots
from orderloom.llm.product_code import ProductCode
from orderloom.operators.joins import IdFilter, id_salt, splittable_join, salted_join

# Target number of vectors per part. Each filter is split into parts, and a tile compares two parts.
PART_VECTORS = 512
# Small tiles are sent to Python in bundles of about this many vectors.
VECTORS_PER_BUNDLE = 256
# Number of vectors decoded per batch.
DECODE_BATCH_SIZE = 256
# Lower bound on the radius used to project vectors around their mean, which limits distortion.
MIN_RADIUS = 0.6
# Vectors whose radius around their mean is at most this value are not projected.
TIGHT_RADIUS = 0.2
# Well above the floating-point error of a cosine similarity.
ROUNDING_TOLERANCE = 1e-9

_TILE_KEYS = ("filter", "low", "high")


def embedding_components(
    vectors: DataFrame, threshold: float = 0.98, filters: int = 24, seed: int = 0
) -> DataFrame:
    """Cluster ``vec_id``, ``embedding``, ``label`` rows by a cosine similarity threshold.

    Returns one row per vector with ``n_links``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that id is its own). Pairs below the threshold are never
    linked. Each vector is assigned at least ``filters`` filters; the default gives over 99.9%
    recall at a similarity of 0.98, or 99% when the mean similarity is 0.75. Lower thresholds need
    more filters.

    Only vectors with the same dimension and label are compared. A vector is never linked if it has
    no label, is null or zero, or has a null or non-finite element. Rows with a null id are dropped,
    duplicate ids are deduplicated by keeping the greatest vector, and other columns are ignored.
    Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1 or filters < 1:
        raise ValueError("threshold must be a cosine, and filters positive")
    df = deduplicate_by_id(
        vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    df = df.withColumn("vec_id", F.col("vec_id").cast("bigint"))
    with workspace(vectors.sparkSession) as work:
        members = work.stage(_group_identical_vectors(df.where(_is_comparable())))
        canonical_ids = members.where(F.col("vec_id") == F.col("node")).select(
            "vec_id", "copies"
        )
        unique_vectors = work.stage(df.join(canonical_ids, "vec_id"))
        partial_links = work.stage(
            _compare_vectors(unique_vectors, threshold, filters, seed, work)
        )

        roots = link_components(partial_links.select("node", "root"))
        totals = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
        assignments = splittable_join(
            members, totals.join(roots, "node", "left"), ["node"], "left"
        )
        n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
            "links", F.lit(0)
        )
        component_id = F.coalesce("root", "node", "vec_id")
        result = df.select("vec_id").join(assignments, "vec_id", "left")
        return stage(
            result.select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _largest_magnitude() -> Column:
    return F.greatest(F.array_max("embedding"), -F.array_min("embedding"))


def _is_comparable() -> Column:
    """Check that a row has a label and a finite, non-zero embedding with no null elements.

    Spark orders NaN above infinity, so the largest magnitude shows whether all elements are finite.
    """
    max_abs = _largest_magnitude()
    has_no_nulls = ~F.exists("embedding", F.isnull)
    return (
        F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _group_identical_vectors(df: DataFrame) -> DataFrame:
    """Map each ``vec_id`` to its exact-duplicate group, matching on label and embedding.

    ``node`` is the smallest id in the group and ``copies`` is the group size.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    fingerprints = df.select("vec_id", digest.alias("digest"))
    groups = fingerprints.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    return salted_join(fingerprints, groups, ["digest"], id_salt("vec_id")).drop(
        "digest"
    )


def _compare_vectors(
    unique_vectors: DataFrame,
    threshold: float,
    filters: int,
    seed: int,
    work: Workspace,
) -> DataFrame:
    """Return ``links`` and the smallest connected id (``root``) per ``node`` and tile or clique."""
    labelled = unique_vectors.select(
        "vec_id", "embedding", F.xxhash64("label").alias("label")
    )
    with_centroids = _with_centroids(
        labelled.withColumn("length", F.size("embedding")), work
    )
    decode = partial(_assign_filters, unique_vectors.count(), filters, seed)
    passes = work.stage(
        with_centroids.mapInArrow(decode, "vec_id bigint, filter bigint")
    )

    buckets = passes.groupBy("filter").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("vec_id")).alias("crowd")
    )
    # Deduplicate filters that match exactly the same set of vectors.
    shared = (
        buckets.where("size > 1")
        .groupBy("size", "crowd")
        .agg(F.min("filter").alias("filter"))
    )
    passes = work.stage(splittable_join(passes, shared.drop("crowd"), ["filter"]))
    cliques = _find_cliques(unique_vectors, passes, threshold, work)
    assignments = work.stage(_seats(passes, cliques))
    n_tile_rows = (
        assignments.select(F.inline("seats")).agg(F.sum("visits")).first()[0] or 0
    )

    assigned = unique_vectors.join(assignments, "vec_id").select("*", F.inline("seats"))
    replicated = assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("visits") - 1))
    )
    tiled = replicated.select(
        *("vec_id", "embedding", "copies", "clique", "filter", "part"),
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        F.filter("seats.filter", lambda filter_id: filter_id < F.col("filter")).alias(
            "earlier"
        ),
    )
    bundle_id = F.pmod(
        F.xxhash64(*_TILE_KEYS), F.lit(n_tile_rows // VECTORS_PER_BUNDLE + 1)
    )

    def verify(tiles: pa.Table) -> pa.Table:
        return _verify_bundle(tiles, threshold)

    bundles = tiled.withColumn("bundle", bundle_id).groupBy("bundle")
    return bundles.applyInArrow(verify, "node bigint, links bigint, root bigint").union(
        cliques
    )


def _with_centroids(vectors: DataFrame, work: Workspace) -> DataFrame:
    """Add the centroid (``centre``) and ``radius`` of the unit vectors per label and dimension.

    The radius is 1 and the centroid is null for groups that are small, already well distributed, or
    clustered so tightly that they are better handled as a clique.
    """
    large_labels = vectors.groupBy("label").count().where(F.col("count") > PART_VECTORS)
    eligible = vectors.where(
        IdFilter.of(work.stage(large_labels), "label").may_hold("label")
    )
    sums = eligible.mapInArrow(
        _sum_unit_vectors, "label bigint, count bigint, total array<double>"
    )
    exploded = sums.select(
        "label", F.size("total").alias("length"), "count", F.posexplode("total")
    )
    means = exploded.groupBy("label", "length", "pos").agg(
        F.expr("sum(col) / sum(count) AS mean")
    )
    radius = F.ceil(10 * F.sqrt(F.abs(1 - F.sum(F.col("mean") ** 2)))) / 10
    centroids = means.groupBy("label", "length").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre"),
        radius.alias("radius"),
    )
    centroids = centroids.where(f"radius > {TIGHT_RADIUS} AND radius < 1")
    centroids = work.stage(
        centroids.withColumn("radius", F.greatest("radius", F.lit(MIN_RADIUS)))
    )
    return splittable_join(vectors, centroids, ["label", "length"], "left").fillna(
        1.0, ["radius"]
    )


def _find_cliques(
    unique_vectors: DataFrame, passes: DataFrame, threshold: float, work: Workspace
) -> DataFrame:
    """Return each member ``node``, its in-clique ``links`` and the clique's smallest id (``root``).

    Vectors whose largest filter bucket spans multiple tiles are tested against their centroid.
    """

    def dot(a: Column | str, b: Column | str) -> Column:
        return F.aggregate(F.zip_with(a, b, operator.mul), F.lit(0.0), operator.add)

    oversized = passes.where(F.col("size") > PART_VECTORS)
    if oversized.isEmpty():
        return oversized.limit(0).selectExpr(
            "vec_id AS node", "0L AS links", "vec_id AS root"
        )
    buckets = oversized.groupBy("vec_id").agg(
        F.max(F.struct("size", "filter"))["filter"].alias("home")
    )
    scale = F.array_repeat(_largest_magnitude().cast("double"), F.size("embedding"))
    scaled = F.zip_with("embedding", scale, operator.truediv).alias("vector")
    candidates = unique_vectors.join(buckets, "vec_id").select(
        "vec_id", "copies", "home", scaled
    )

    sums = (
        candidates.select("home", F.posexplode("vector"))
        .groupBy("home", "pos")
        .sum("col")
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "sum(col)")))["sum(col)"]
    centroids = sums.groupBy("home").agg(centroid.alias("centre"))
    norm_product = F.sqrt(dot("vector", "vector") * dot("centre", "centre"))
    is_near = dot("vector", "centre") > norm_product * (
        math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    )
    with_centroids = salted_join(
        candidates, centroids, ["home"], id_salt("vec_id"), roster=buckets
    )
    members = work.stage(
        with_centroids.where(is_near).select("vec_id", "copies", "home")
    )

    totals = members.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    with_totals = salted_join(members, totals, ["home"], id_salt("vec_id"))
    return work.stage(
        with_totals.selectExpr("vec_id AS node", "size - copies AS links", "root")
    )


def _seats(passes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return each vector's ``clique`` and its ``part`` assignment within each ``filter``.

    ``visits`` is the number of parts the vector is compared with. A filter's largest clique is
    assigned to its last parts, which are not compared with each other.
    """
    with_roots = passes.join(
        cliques.selectExpr("node AS vec_id", "root"), "vec_id", "left"
    )
    clique_sizes = with_roots.dropna().groupBy("filter", "root").count()
    largest = clique_sizes.groupBy("filter").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    clique_size = F.coalesce("largest.count", F.lit(0))
    n_clique_parts, n_other_parts = (
        F.ceil(count / PART_VECTORS)
        for count in (clique_size, F.col("size") - clique_size)
    )
    in_clique = F.col("root") == F.col("largest.root")
    id_hash = F.xxhash64("vec_id")
    part = F.when(in_clique, n_other_parts + F.pmod(id_hash, n_clique_parts)).otherwise(
        F.pmod(id_hash, n_other_parts)
    )
    n_tiles = F.when(in_clique, n_other_parts).otherwise(n_other_parts + n_clique_parts)
    assignment = F.struct("filter", part.alias("part"), n_tiles.alias("visits"))
    return (
        splittable_join(with_roots, largest, ["filter"], "left")
        .where(n_other_parts > 0)
        .groupBy("vec_id", F.coalesce("root", "vec_id").alias("clique"))
        .agg(F.collect_list(assignment).alias("seats"))
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = batch["length"].to_numpy()
        yield from (
            (dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist()
        )


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for dim, batch in _split_by_dimension(batches):
        batch = batch.sort_by("label")
        starts = np.flatnonzero(run_start_mask(batch["label"].to_numpy()))
        normalized = _l2_normalize(list_values(batch["embedding"]).reshape(-1, dim))
        sums = to_list_array(
            dim * np.arange(len(starts) + 1),
            np.add.reduceat(normalized, starts).ravel(),
        )
        labels = batch["label"].take(starts)
        counts = np.diff(starts, append=len(batch))
        yield pa.record_batch({"label": labels, "count": counts, "total": sums})


def _project_to_sphere(offsets: np.ndarray, radius: float) -> np.ndarray:
    """Project centroid offsets onto a sphere, mapping 0 to a pole and ``radius`` to the equator."""
    distance = np.linalg.norm(offsets, axis=1, keepdims=True)
    angle = np.pi / 2 * np.minimum(distance / radius, 1)
    return np.hstack(
        [
            offsets * np.sin(angle) / np.maximum(distance, ROUNDING_TOLERANCE),
            np.cos(angle),
        ]
    )


def _assign_filters(
    count: int, filters: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a (``vec_id``, ``filter``) row for each filter that a vector passes.

    Label and dimension are hashed into the filter id, so vectors are compared only if both match.
    """
    get_code = cache(partial(ProductCode.draw, vectors=count, seed=seed))
    for dim, batch in _split_by_dimension(batches):
        radii = batch["radius"].to_numpy()
        for radius in np.unique(radii).tolist():
            radius_group = batch.filter(radii == radius)
            for start in range(0, len(radius_group), DECODE_BATCH_SIZE):
                chunk = radius_group[start : start + DECODE_BATCH_SIZE]
                normalized = _l2_normalize(
                    list_values(chunk["embedding"]).reshape(-1, dim)
                )
                if radius < 1:
                    normalized = _project_to_sphere(
                        normalized - list_values(chunk["centre"]).reshape(-1, dim),
                        radius,
                    )
                code = get_code(normalized.shape[1], filters=round(filters / radius**2))
                rows, filter_ids = code.decode(normalized)
                namespace = mix64(chunk["label"].to_numpy().view(np.uint64) + dim).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "vec_id": chunk["vec_id"].take(rows),
                        "filter": namespace[rows] ^ filter_ids,
                    }
                )


def _verify_bundle(tiles: pa.Table, threshold: float) -> pa.Table:
    """Verify the pairs in each tile by cosine similarity and return link counts and local roots.

    A pair that shares multiple filters is counted only under the smallest filter id.
    """
    tiles = tiles.sort_by([(name, "ascending") for name in (*_TILE_KEYS, "vec_id")])
    ids, copies, clique, part, low, high = (
        tiles[name].to_numpy()
        for name in ("vec_id", "copies", "clique", "part", "low", "high")
    )
    vectors = list_values(tiles["embedding"])
    dims = list_lengths(tiles["embedding"])
    prior_filters = list_values(tiles["earlier"])
    n_prior = list_lengths(tiles["earlier"])
    vector_offsets = lengths_to_offsets(dims)
    prior_offsets = lengths_to_offsets(n_prior)

    links = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    tile_starts = np.flatnonzero(
        run_start_mask(tiles["filter"].to_numpy(), low, high)
    ).tolist()
    for start, end in pairwise([*tile_starts, len(ids)]):
        tile = slice(start, end)
        normalized = _l2_normalize(
            vectors[vector_offsets[start] : vector_offsets[end]].reshape(
                end - start, -1
            )
        )
        adjacency = np.triu(normalized @ normalized.T >= threshold, 1) & (
            clique[tile, None] != clique[tile]
        )
        if low[start] != high[start]:
            adjacency &= part[tile, None] != part[tile]
        if not adjacency.any():
            continue
        adjacency &= ~_shares_filter(
            prior_filters[prior_offsets[start] : prior_offsets[end]], n_prior[tile]
        )
        links[tile] = adjacency @ copies[tile] + copies[tile] @ adjacency
        roots[tile] = ids[tile][find_local_roots(*np.nonzero(adjacency), end - start)]
    return pa.table({"node": ids, "links": links, "root": roots}).filter(links > 0)


def _shares_filter(filters: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of filter lists intersect."""
    unique_filters, col_indices = np.unique(filters, return_inverse=True)
    membership = np.zeros((len(counts), len(unique_filters)), np.float32)
    membership[owners(counts), col_indices] = 1
    return membership @ membership.T > 0
