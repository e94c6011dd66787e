"""Exact frequent itemset mining up to a maximum itemset size.

Itemsets are extended one item at a time, and only if frequent. Spark's FP-growth has no size limit,
so a few large overlapping baskets would make it enumerate exponentially many itemsets.

A narrow basket is collected into a short array and its itemsets are enumerated directly. A wide
basket is never collected: its pairs are generated in tiles distributed across the cluster. For
larger itemsets, it is only probed for candidates whose subsets are all frequent.

A few very large baskets, such as a standing order for the whole catalogue, skip pair generation.
An item's ``min_count - 1`` widest baskets cannot make a pair frequent on their own, so the item is
deferred in those baskets, and they are only probed for candidate pairs from other baskets.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.operators.joins import filter_by_keys, splittable_join
from orderloom.operators.sequences import SlicedWindow

# A basket is wide if it has more than this many frequent items.
WIDE_BASKET_THRESHOLD = 32
# Approximate number of items per chunk of a wide basket. Each tile pairs two chunks.
PART_ITEMS = 256


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset in at least ``min_count`` baskets.

    ``basket_items`` must hold distinct, materialised (``basket``, ``item``) rows. Only itemsets
    with two or more items are returned.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_count)
    )
    codes = stage(
        frequent_items.select("item", F.monotonically_increasing_id().alias("code"))
    )
    encoded = stage(splittable_join(basket_items, codes, ["item"]).drop("item"))
    widths = (
        encoded.groupBy("basket").count().where(F.col("count") > WIDE_BASKET_THRESHOLD)
    )
    chunk_counts = stage(
        widths.select("basket", F.ceil(F.col("count") / PART_ITEMS).alias("parts"))
    )
    annotated = splittable_join(encoded, chunk_counts, ["basket"], "left")

    wide = stage(annotated.where(F.col("parts").isNotNull()))
    sorted_codes = F.sort_array(F.collect_list("code")).alias("rest")
    narrow = annotated.where(F.isnull("parts")).groupBy("basket").agg(sorted_codes)
    narrow_sets = _extend_itemsets(
        stage(narrow.where(F.size("rest") > 1).select("rest")), "item_1"
    )

    levels = []
    wide_sets = _prune_wide_pairs(
        wide, _extend_itemsets(narrow_sets, "item_2"), min_count
    )
    for size in range(2, max_size + 1):
        cols = [f"item_{index + 1}" for index in range(size)]
        if levels:
            prefix = cols[:-1]
            narrow_sets = filter_by_keys(
                narrow_sets.where(F.size("rest") > 0), levels[-1], prefix
            )
            probes = splittable_join(
                wide_sets, stage(_generate_candidates(levels[-1], cols)), prefix
            )
            membership = wide.select("basket", F.col("code").alias(cols[-1]))
            wide_sets = stage(filter_by_keys(probes, membership, ["basket", cols[-1]]))
        narrow_sets = _extend_itemsets(narrow_sets, cols[-1])
        counts = (
            narrow_sets.select(*cols)
            .union(wide_sets.select(*cols))
            .groupBy(*cols)
            .count()
        )
        levels.append(stage(counts.where(F.col("count") >= min_count)))
    return _decode_itemsets(levels, codes)


def wide_pairs(wide: DataFrame) -> DataFrame:
    """Generate (``basket``, ``item_1``, ``item_2``) from (``basket``, ``code``, ``parts``) rows."""
    chunk = F.pmod(F.xxhash64("code"), F.col("parts"))
    other_chunk = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tile_key = ["basket", "row", "column"]
    # Tiles have small inputs but large outputs, so Spark must not coalesce partitions by input size.
    n_partitions = int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = wide.withColumns({"row": chunk, "column": other_chunk}).repartition(
        n_partitions, *tile_key
    )
    right = wide.withColumns({"column": chunk, "row": other_chunk}).repartition(
        n_partitions, *tile_key
    )
    pairs = left.select(*tile_key, F.col("code").alias("item_1")).join(
        right.select(*tile_key, F.col("code").alias("item_2")).hint("shuffle_hash"),
        tile_key,
    )
    return pairs.where(F.col("item_1") < F.col("item_2")).drop("row", "column")


def _prune_wide_pairs(
    wide: DataFrame, narrow_pairs: DataFrame, min_count: int
) -> DataFrame:
    """Return a subset of ``wide_pairs`` that includes all of its frequent pairs.

    ``narrow_pairs`` holds the pairs from narrow baskets. Neither item of a frequent pair is
    deferred in the pair's narrowest basket, so the pair is always generated there.
    """
    oversized = wide.where("parts > 1").withColumn("narrowness", -F.col("parts"))
    by_width = SlicedWindow(["code"], ["narrowness", "basket"])
    deferred = stage(
        by_width.first_rows(oversized, min_count - 1, "rank").select("basket", "code")
    )
    if deferred.isEmpty():
        return wide_pairs(wide)
    remaining = stage(
        wide.select("basket", "code").join(deferred, ["basket", "code"], "left_anti")
    )
    chunk_counts = remaining.groupBy("basket").agg(
        F.ceil(F.count("*") / PART_ITEMS).alias("parts")
    )
    generated = stage(wide_pairs(splittable_join(remaining, chunk_counts, ["basket"])))

    cols = ["item_1", "item_2"]
    deferred_counts = deferred.groupBy("code").count()
    counts = (
        narrow_pairs.select(*cols).union(generated.select(*cols)).groupBy(*cols).count()
    )
    for item_col in cols:
        counts = splittable_join(
            counts, deferred_counts.toDF(item_col, "spare"), [item_col], "left"
        )
        counts = counts.withColumn(
            "count", F.col("count") + F.zeroifnull("spare")
        ).drop("spare")
    candidates = stage(counts.where(F.col("count") >= min_count).select(*cols))

    def probe_baskets(
        deferred_col: str, other_col: str, basket_items: DataFrame
    ) -> DataFrame:
        probes = splittable_join(
            candidates, deferred.toDF("basket", deferred_col), [deferred_col]
        )
        membership = basket_items.select("basket", F.col("code").alias(other_col))
        return filter_by_keys(probes, membership, ["basket", other_col])

    matched = probe_baskets("item_1", "item_2", wide).union(
        probe_baskets("item_2", "item_1", remaining)
    )
    return generated.unionByName(stage(matched))


def _extend_itemsets(itemsets: DataFrame, item_col: str) -> DataFrame:
    """Extend each itemset by one item, producing a row for every later item in its basket."""
    extended = itemsets.select("*", F.posexplode("rest").alias("index", item_col))
    remaining = F.slice("rest", F.col("index") + 2, F.size("rest"))
    return extended.withColumn("rest", remaining).drop("index")


def _generate_candidates(frequent: DataFrame, cols: list[str]) -> DataFrame:
    """Generate Apriori candidates: itemsets one item larger whose subsets are all frequent."""
    itemsets = frequent.drop("count")
    prefix = cols[:-2]
    candidates = splittable_join(itemsets, itemsets.toDF(*prefix, cols[-1]), prefix)
    candidates = candidates.where(F.col(cols[-2]) < F.col(cols[-1]))
    for prefix_subset in combinations(prefix, len(prefix) - 1):
        subset = [*prefix_subset, *cols[-2:]]
        candidates = filter_by_keys(candidates, itemsets.toDF(*subset), subset)
    return candidates


def _decode_itemsets(levels: list[DataFrame], codes: DataFrame) -> DataFrame:
    itemsets = [
        level.select(F.array(*level.columns[:-1]).alias("codes"), "count")
        for level in levels
    ]
    exploded = reduce(DataFrame.union, itemsets).withColumn("code", F.explode("codes"))
    items = F.sort_array(F.collect_list("item")).alias("items")
    decoded = (
        splittable_join(exploded, codes, ["code"]).groupBy("codes", "count").agg(items)
    )
    return decoded.select("items", "count")
