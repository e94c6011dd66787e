"""Exact top-k maximum inner product search with norm-based pruning.

An inner product is bounded by the product of the two norms, so items are sorted by descending norm
and split into blocks. Each user is scored against the leading blocks to set a threshold, then only
against blocks whose upper bound reaches it. Pruning depends on how much the norms vary: a long tail
of low-norm items is skipped, whereas items with equal norms are all scored.

Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product" (2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage, workspace
from orderloom.operators.joins import hash_salt, splittable_join, salted_join
from orderloom.operators.sequences import with_place

# Target number of item blocks, subject to the block size limits below.
TARGET_BLOCKS = 64
MIN_BLOCK_ITEMS = 32
MAX_BLOCK_ITEMS = 4096
# Approximate number of users a task scores against one block at a time.
TILE_USERS = 1024
# Adjacent blocks share an upper bound, giving this many bounds per doubling of the block count.
BOUNDS_PER_DOUBLING = 8

# Exceeds the relative rounding error of a double-precision product.
_ROUNDING_TOLERANCE = 1e-9
_SCORE_SCHEMA = "user bigint, item bigint, score double"


@dataclass(frozen=True)
class TopKResult:
    """Top-k search result. ``places`` has columns ``user``, ``place``, ``item`` and ``score``.

    ``share_scored`` is the fraction of all user-block pairs that were scored.
    """

    places: DataFrame
    share_scored: float


def find_top_k_items(
    users: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> TopKResult:
    """Return each user's top ``k`` items by inner product plus the item's ``bias``.

    ``users`` has a unique integer ``user`` and ``items`` a unique integer ``item``. Both have a
    finite ``vector`` of the same dimension. The (``user``, ``item``) pairs in ``excluded`` are
    skipped, and a user with fewer than ``k`` eligible items gets all of them. Ties are broken by
    the lower item id.
    """
    if k < 1:
        raise ValueError("places must be positive")
    id_casts = {
        name: F.col(name).cast(df.schema[name].dataType)
        for name, df in (("user", users), ("item", items))
    }
    with workspace(users.sparkSession) as work:
        items = work.keep(
            items.select("item", "vector", "bias", _vector_norm().alias("length"))
        )
        if not (n_items := items.count()):
            empty_df = users.sparkSession.createDataFrame([], _SCORE_SCHEMA)
            return TopKResult(_rank_top_k(empty_df, k).withColumns(id_casts), 0.0)
        block_size = min(
            max(n_items // TARGET_BLOCKS, MIN_BLOCK_ITEMS), MAX_BLOCK_ITEMS
        )
        n_blocks = -(-n_items // block_size)
        ranked = with_place(items, "length", "item", "rank")
        items = work.keep(
            ranked.withColumn("block", F.expr(f"(rank - 1) DIV {block_size}"))
        )
        block_items = F.sort_array(F.collect_list(F.struct("item", "vector", "bias")))
        blocks = work.keep(items.groupBy("block").agg(block_items.alias("members")))

        excluded = splittable_join(
            excluded.select("user", "item").withColumns(id_casts), items, ["item"]
        )
        excluded = work.keep(
            excluded.groupBy("user", "block").agg(F.collect_set("item").alias("bars"))
        )
        excluded_counts = excluded.groupBy("user").agg(
            F.sum(F.size("bars")).alias("count")
        )
        # Blocks 0 through ``lead`` hold enough items to fill the user's top k after exclusions.
        lead = F.expr(
            f"least((coalesce(count, 0) + {k - 1}) DIV {block_size}, {n_blocks - 1})"
        )
        users = users.select("user", "vector").join(excluded_counts, "user", "left")
        users = work.keep(users.withColumns({"length": _vector_norm(), "lead": lead}))
        n_users = users.count()

        def score_pairs(user_blocks: DataFrame) -> DataFrame:
            user_blocks = user_blocks.select("user", "vector", "block")
            return _score_blocks(
                user_blocks, blocks, excluded, n_users // TILE_USERS + 1, k
            )

        leading = users.withColumn("block", F.explode(F.sequence(F.lit(0), "lead")))
        initial_top_k = work.keep(_rank_top_k(score_pairs(leading), k))
        thresholds = initial_top_k.where(F.col("place") == k).select("user", "score")
        candidates = _find_candidate_blocks(users.join(thresholds, "user"), items)
        top_k = _rank_top_k(
            initial_top_k.drop("place").unionByName(score_pairs(candidates)), k
        )
        n_scored = leading.select("block").union(candidates.select("block")).count()
        return TopKResult(
            stage(top_k.withColumns(id_casts)), n_scored / max(n_users * n_blocks, 1)
        )


def _vector_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _find_candidate_blocks(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return a row per ``block`` after a user's ``lead`` whose upper bound reaches their ``score``."""
    block_group = F.floor(BOUNDS_PER_DOUBLING * F.log2(F.col("block") + 1)).alias(
        "step"
    )
    bound_aggs = (F.min("block"), F.max("block"), F.max("length"), F.max("bias"))
    rows = items.groupBy(block_group).agg(*bound_aggs).drop("step").collect()
    bounds = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    bounds = bounds.cast(
        "array<struct<first: bigint, last: bigint, length: double, bias: double>>"
    )

    def is_candidate(bound: Column) -> Column:
        max_product = F.col("length") * bound["length"] * (1 + _ROUNDING_TOLERANCE)
        return (bound["last"] > F.col("lead")) & (
            max_product + bound["bias"] >= F.col("score")
        )

    block_ranges = users.withColumn("bound", F.explode(F.filter(bounds, is_candidate)))
    block_ids = F.sequence(F.greatest("bound.first", F.col("lead") + 1), "bound.last")
    return block_ranges.withColumn("block", F.explode(block_ids))


def _score_blocks(
    user_blocks: DataFrame,
    blocks: DataFrame,
    excluded: DataFrame,
    n_batches: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` items per user-block pair, scoring each block's users in batches."""

    def score_tile(users: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_in_block(users.sort_by("user"), block["members"][0].values, k)

    tile_key = ["block", "party"]
    user_blocks = user_blocks.withColumn(
        "party", F.pmod(F.xxhash64("user"), F.lit(n_batches))
    )
    replicas = salted_join(
        user_blocks.select(tile_key).distinct(), blocks, ["block"], hash_salt("party")
    )
    tile_users = user_blocks.join(excluded, ["user", "block"], "left")
    tiles = tile_users.groupBy(tile_key).cogroup(
        replicas.toDF(*replicas.columns).groupBy(tile_key)
    )
    return tiles.applyInArrow(score_tile, _SCORE_SCHEMA)


def _top_k_in_block(users: pa.Table, items: pa.StructArray, k: int) -> pa.Table:
    item_ids = items.field("item").to_numpy().astype(np.int64)
    scores = _to_matrix(users["vector"]) @ _to_matrix(items.field("vector")).T
    scores += items.field("bias").to_numpy()
    exclusions = users["bars"].combine_chunks()
    excluded_indices = np.searchsorted(item_ids, pc.list_flatten(exclusions).to_numpy())
    scores[pc.list_parent_indices(exclusions).to_numpy(), excluded_indices] = -np.inf

    user_ids = users["user"].cast(pa.int64())
    rows = np.arange(len(scores))
    results = []
    for _ in range(min(k, len(item_ids))):
        best = scores.argmax(axis=1)
        table = pa.table(
            {"user": user_ids, "item": item_ids[best], "score": scores[rows, best]}
        )
        results.append(table.filter(scores[rows, best] > -np.inf))
        scores[rows, best] = -np.inf
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("score"), "item")
    )
    ranked = scores.select("user", rank.alias("place"), "item", "score")
    return ranked.where(F.col("place") <= k)
