"""Test generic operators against plain Python, using skewed keys and many partitions."""

from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.operators import itemsets, joins, sequences, similar_text
from orderloom.operators.attributes import first_per_key, last_per_key, pivot_attributes
from orderloom.operators.components import connected_components
from orderloom.operators.itemsets import WIDE_BASKET_THRESHOLD, find_frequent_itemsets
from orderloom.operators.quantiles import quantile_summary
from orderloom.operators.sequences import SlicedWindow, with_place
from orderloom.operators.similar_text import SMALL_BLOCK, find_similar_pairs
from orderloom.sources.schemas import SCHEMAS
from tests.compare import spy_on_row_counts, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(spark, num_rows, hot_key=7):
    """Build ``id`` and ``key`` rows: a third with the hot key, the rest in groups of four."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.floor(F.col("id") / 6) + 10
    )
    return spark.range(0, num_rows, numPartitions=8).withColumn("key", key)


def sum_by_key(df):
    return df.dropna().groupBy("key").agg(F.sum("id").alias("total"))


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("total")).collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def test_pivot_uses_first_row_even_if_value_is_null(spark):
    rows = [(2, 1, "a", "late"), (1, 1, "a", None), (4, 1, "b", "y"), (3, 1, "b", "x")]
    rows += [(5, 2, "A", "other key"), (6, 2, None, "no key"), (7, 3, "b", "")]
    meta = spark.createDataFrame(rows, SCHEMAS["postmeta"])
    pivoted = pivot_attributes(meta, "post_id", {"first": "a", "second": "b"})
    assert collect_sorted_tuples(pivoted) == [(1, None, "x"), (3, None, "")]
    assert collect_sorted_tuples(
        first_per_key(meta, ["post_id"], ["meta_id"]), "meta_id"
    ) == [(1,), (5,), (7,)]
    assert collect_sorted_tuples(
        last_per_key(meta, ["post_id"], ["meta_id"]), "meta_id"
    ) == [(4,), (6,), (7,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    facts = make_skewed_rows(spark, 200_000)
    totals = sum_by_key(facts).where(F.col("key") % 5 != 0)
    salted = joins.salted_join(facts, totals, ["key"], joins.id_salt("id"), how)
    unsalted = facts.join(totals, "key", how)
    assert salted.exceptAll(unsalted).isEmpty() and salted.count() == unsalted.count()
    assert (
        get_max_partition_share(salted)
        < 0.2
        < 1 / 3
        < get_max_partition_share(unsalted)
    )


@pytest.fixture
def eager_skew_handling(spark_settings):
    """Lower the AQE skew join thresholds to suit the small test data."""
    spark_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.usefixtures("eager_skew_handling")
@pytest.mark.parametrize("hot_key", [None, 0, 7])
def test_dimension_lookup_reduces_skew_for_any_hot_key(spark, hot_key):
    facts = make_skewed_rows(spark, 60_000, hot_key)
    totals = sum_by_key(facts)
    actual = joins.lookup_dimension(facts, F.col("key"), totals, "key", spread_by="id")
    expected = facts.join(totals, "key", "left").select(*actual.columns)
    assert actual.exceptAll(expected).isEmpty() and actual.count() == expected.count()
    assert get_max_partition_share(actual) < 0.2


@pytest.mark.usefixtures("eager_skew_handling")
def test_splittable_join_reduces_skew_with_aggregated_dimension(spark):
    facts = make_skewed_rows(spark, 60_000)
    joined = joins.splittable_join(facts, sum_by_key(facts), ["key"])
    assert joined.count() == 60_000 and get_max_partition_share(joined) < 0.2


@pytest.mark.parametrize("limit", [5, 4])
def test_id_filter_uses_bloom_filter_above_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    ids = [(-3,), (3,), (6,), (127,), (900,)]
    df = spark.range(-1000, 1000)
    id_filter = joins.IdFilter.of(
        spark.createDataFrame([*ids, (None,)], "id bigint"), "id"
    )
    assert bool(id_filter.bloom) == (limit < len(ids))
    assert df.where(id_filter.may_hold("id")).count() == len(ids)
    assert collect_sorted_tuples(id_filter.rows_of(df, "id")) == ids
    assert collect_sorted_tuples(id_filter.with_gaps().rows_of(df, "id")) == ids
    assert id_filter.rows_without(df, "id").count() == 2000 - len(ids)


def test_bloom_filter_false_positives_do_not_affect_results(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 1) AS id")
    even_ids = joins.IdFilter.of(df.where("id % 2 = 0"), "id").blurred()
    assert df.where(even_ids.may_hold("id")).count() > 25_000
    assert (
        even_ids.rows_of(df, "id").count()
        == even_ids.rows_without(df, "id").count()
        == 25_000
    )


@pytest.mark.usefixtures("eager_skew_handling")
def test_key_filter_uses_skew_join_before_aggregation_on_same_key(spark, capsys):
    facts = make_skewed_rows(spark, 60_000)
    totals = sum_by_key(
        joins.filter_by_keys(facts, facts.select("key").distinct(), ["key"])
    )
    assert sorted(totals.collect()) == collect_sorted_tuples(sum_by_key(facts))
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


def test_running_totals_carry_across_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SLICE_ROWS", 7)
    df = make_skewed_rows(spark, 600)
    sliced = SlicedWindow(["key"], ["id"])
    actual = sliced.with_running(
        sliced.split(df), total=(F.sum, "id"), parity=(F.bit_xor, "id")
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = df.withColumns(
        {"total": F.sum("id").over(window), "parity": F.bit_xor("id").over(window)}
    )
    assert collect_sorted_tuples(actual, *expected.columns) == collect_sorted_tuples(
        expected
    )


def test_sliced_window_matches_native_window(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SLICE_ROWS", 7)
    df = make_skewed_rows(spark, 600).withColumn(
        "value", F.nullif(F.col("id") % 4, F.lit(0))
    )
    sliced = SlicedWindow(["key"], ["id"])
    window = Window.partitionBy("key").orderBy("id")
    # The filter leaves empty slices in the middle of the hot key's group.
    predicate = ~F.col("id").between(50, 550) | (F.col("key") != 7)

    actual = sliced.with_previous(
        sliced.split(df).where(predicate), "previous", "value"
    )
    actual = sliced.with_number(sliced.with_next(actual, "next", "value"), "number")
    expected = df.where(predicate).withColumns(
        {
            "previous": F.lag(F.struct("value")).over(window),
            "next": F.lead(F.struct("value")).over(window),
            "number": F.row_number().over(window),
        }
    )
    assert collect_sorted_tuples(actual, *expected.columns) == collect_sorted_tuples(
        expected
    )


def test_ranks_by_score_then_tiebreaker(spark):
    scored = spark.range(100).withColumn("score", F.col("id") % 7)
    ranked = with_place(scored, "score", "id", "place")
    expected_ids = sorted(range(100), key=lambda n: (-(n % 7), n))
    assert collect_sorted_tuples(ranked, "place", "id") == list(
        enumerate(expected_ids, start=1)
    )


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    shuffled = Random(1).sample(range(-5000, 0), 5000)
    components = [shuffled, list(range(1000, 1100)), [2**62, 2**62 + 1]]
    edges = [edge for component in components for edge in pairwise(component)] * 2
    edges += [(5999, leaf) for leaf in range(5000, 5999)] + [(7000, 7000)]
    components.append(list(range(5000, 6000)))
    roots = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert collect_sorted_tuples(roots) == sorted(
        (node, min(c)) for c in components for node in sorted(c)[1:]
    )


@pytest.mark.parametrize("wide_baskets", [0, 3, 6])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, wide_baskets):
    monkeypatch.setattr(itemsets, "PART_ITEMS", WIDE_BASKET_THRESHOLD + 1)
    rng = Random(wide_baskets)
    item_ids = range(WIDE_BASKET_THRESHOLD + 10)
    min_count = 4
    weights = [1 / (item + 5) for item in item_ids]
    baskets = [
        set(rng.choices(item_ids, weights, k=rng.randint(1, 7))) for _ in range(400)
    ]
    baskets += [
        set(rng.sample(item_ids, WIDE_BASKET_THRESHOLD + 1 + n))
        for n in range(wide_baskets)
    ]
    counts = Counter(
        items
        for basket in baskets
        for n in (2, 3, 4)
        for items in combinations(sorted(basket), n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item int"), min_count, 4
    )
    expected = {items: count for items, count in counts.items() if count >= min_count}
    assert {tuple(items): count for items, count in actual.collect()} == expected


def test_itemset_mining_handles_baskets_with_thousands_of_frequent_items(spark):
    # Each pair of the five wide baskets shares 500 items, which reach minimum support through
    # single-item baskets. One three-item set appears in all five.
    basket_pairs = list(combinations(range(5), 2))
    rows = [
        (basket, item)
        for item in range(5000)
        for basket in (*basket_pairs[item % 10], 5 + item)
    ]
    rows += [(basket, item) for basket in range(5) for item in (-3, -2, -1)]
    actual = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item int"), 3, 4
    )
    assert collect_sorted_tuples(actual) == [
        ([-3, -2], 5),
        ([-3, -2, -1], 5),
        ([-3, -1], 5),
        ([-2, -1], 5),
    ]


def test_single_wide_basket_generates_no_wide_pairs(spark, monkeypatch):
    pair_counts = spy_on_row_counts(monkeypatch, itemsets, "wide_pairs")
    # Every item is in basket 0 and two baskets of its own, except items 1 and 2, which share both.
    basket_expr = "explode(array(0, greatest(id, 2), -greatest(id, 2))) AS basket"
    actual = find_frequent_itemsets(
        spark.range(1, 50_001).selectExpr(basket_expr, "id AS item"), 3, 4
    )
    assert collect_sorted_tuples(actual) == [([1, 2], 3)] and pair_counts == [0]


def test_wide_basket_pairs_are_distributed_across_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    basket = spark.range(0, 3000, 1, 1).selectExpr(
        "id % 1 AS basket", "id AS code", "12L AS parts"
    )
    pairs = itemsets.wide_pairs(basket).withColumn("total", F.col("item_2"))
    assert pairs.count() == 3000 * 2999 // 2 and get_max_partition_share(pairs) < 0.25


def within(a, b, max_edits):
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        within(x, y, max_edits - 1) for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_text, "TILE_TEXTS", 4)
    rng, alphabet = Random(1), "abcdé😀"

    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet[:2]])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [1, 3, 12, *range(47, 52), 200]
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    blocks = {
        "crowded": {
            add_typos(base_text) for base_text in base_texts for _ in range(40)
        },
        "framed": {
            f"{base_texts[3]}{add_typos(add_typos(base_texts[1]))}{base_texts[4]}"
            for _ in range(200)
        },
        "binary": {"".join(rng.choices("a\0", k=rng.randrange(7))) for _ in range(200)},
        "small": {add_typos(base_texts[2]) for _ in range(SMALL_BLOCK)},
        "single": {base_texts[2]},
    }
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    pairs = find_similar_pairs(
        spark.createDataFrame(rows, "block string, t string"), ["block"], "t"
    )
    assert sorted(pairs.select("block", "a.t", "b.t", "distance").collect()) == [
        (block, a, b, 1 if within(a, b, 1) else 2)
        for block, texts in sorted(blocks.items())
        for a, b in combinations(sorted(texts), 2)
        if within(a, b, 2)
    ]


def test_long_common_prefix_adds_no_candidate_pairs(spark, monkeypatch):
    rng = Random(2)
    candidate_counts = spy_on_row_counts(monkeypatch, similar_text, "_meetings")
    names = ["".join(rng.choices(ascii_lowercase, k=14)) for _ in range(20_000)]
    typos = [name[:5] + name[6:] for name in names[:50]]
    rows = [
        (0, "careofthecentralmailroomofthenorthcampusattention" + n)
        for n in names + typos
    ]
    pairs = find_similar_pairs(
        spark.createDataFrame(rows, "block int, t string"), ["block"], "t"
    )
    assert [pairs.count()] == candidate_counts == [len(typos)]


def test_quantiles_preserve_decimal_precision(spark):
    values = [
        Decimal("0.0001"),
        Decimal("999999999999.9997"),
        Decimal("-999999999999.0003"),
    ]
    rows = list(enumerate(values)) * 3 + [(1, values[0])]
    rows = spark.createDataFrame(rows, "group int, value decimal(18,4)")
    summary = quantile_summary(rows, ["group"], "value", {"median": 0.5})
    assert collect_sorted_tuples(summary, "group", "median") == list(enumerate(values))


def test_parallel_actions_preserve_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("ids", "ranges"),
    [
        ([*range(0, 10_000, 10)], [(0, 9990)]),
        ([7, *range(10**10, 10**10 + 10_000, 10)], [(7, 7), (10**10, 10**10 + 9990)]),
        ([*range(0, 50_000, 1000)], [(n, n) for n in range(0, 50_000, 1000)]),
        ([-(2**63), -1, 0, 2**63 - 1], [(-(2**63),) * 2, (-1, 0), (2**63 - 1,) * 2]),
        ([5, 5], [(5, 5)]),
    ],
)
def test_ids_are_split_into_ranges_only_when_pruning_improves(spark, ids, ranges):
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    assert joins.IdFilter.of(df, "id").with_gaps().ranges == ranges
