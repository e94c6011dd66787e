"""Tests for the models: holdout accuracy, absence of data leakage, and sparse training data."""

from collections import Counter, defaultdict
from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.cluster.scratch import measured
from orderloom.models import jobs, recommendations
from orderloom.models.segments import RFM_COLUMNS
from tests.compare import assert_same_rows, run_spec, records, collect_sorted_tuples
from tests.odd_shop import make_edge_case_shop
from tests.shop import make_base_shop

CUTOFF = datetime(2024, 7, 1)
SOURCES = ["sf0.1", "odd", "small", "empty"]


@pytest.fixture(autouse=True)
def no_cross_joins(spark, monkeypatch):
    """Fail the test if it checkpoints, collects or writes a DataFrame planned with a cross join."""
    dataframe_cls = type(spark.range(0))

    def wrap_with_plan_check(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert "Cartesian" not in plan and "NestedLoop" not in plan
            return action(df)

        return wrapper

    for method_name in ("checkpoint", "collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            wrap_with_plan_check(getattr(dataframe_cls, method_name)),
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(wrap_with_plan_check(dataframe_cls.write.fget))
    )


@pytest.mark.parametrize("source", SOURCES)
def test_payment_failure_model_ranks_holdout_orders(spark, sources, source):
    risks_df = jobs.payment_failure_model(spark, sources[source])
    assert_same_rows(
        records(risks_df.drop("risk")), run_spec(sources[source], "held_out_labels")
    )
    risks_pdf = risks_df.toPandas()
    assert risks_pdf.risk.between(0, 1).all()
    if source == "sf0.1":
        positive_scores, negative_scores = (
            risks_pdf.risk[risks_pdf.label == label].to_numpy() for label in (1, 0)
        )
        roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert roc_auc >= 0.7


def test_payment_failure_model_runs_in_session_with_observed_metrics(spark, sources):
    measured(spark.range(1), F.count("*"))
    risks = collect_sorted_tuples(
        jobs.payment_failure_model(spark, sources["sf0.001"]), "risk"
    )
    assert len(set(risks)) > 1


def test_risk_is_constant_without_both_classes_in_training_data(spark, sources):
    risks_df = jobs.payment_failure_model(spark, sources["small"], date(2020, 1, 1))
    assert collect_sorted_tuples(risks_df, "risk") == [(0.5,)] * 4


@pytest.mark.parametrize("source", SOURCES)
def test_forecasts_beat_naive_and_zero_baselines(spark, sources, source):
    weekly_rows = run_spec(sources[source], "weekly_units")
    units_sold = {(row["sku"], row["week"]): row["units"] for row in weekly_rows}
    skus = {sku for sku, week in units_sold if week < date(2024, 12, 2)}
    keys = sorted((sku, date(2024, 12, day)) for sku in skus for day in (2, 9, 16, 23))

    rows = collect_sorted_tuples(jobs.sku_demand_forecast(spark, sources[source]))
    assert [row[:3] for row in rows] == [(*key, units_sold.get(key, 0)) for key in keys]
    actual, forecast = (np.array([float(row[i]) for row in rows]) for i in (2, 3))
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if source == "sf0.1":
        naive_forecast = np.array(
            [float(units_sold.get((sku, date(2024, 11, 25)), 0)) for sku, _ in keys]
        )
        squared_errors = [
            ((actual - prediction) ** 2).sum()
            for prediction in (forecast, naive_forecast, 0)
        ]
        assert squared_errors[0] < 0.8 * min(squared_errors[1:])


@pytest.mark.parametrize("source", ["sf0.01", *SOURCES])
def test_segments_have_low_within_cluster_variance(spark, sources, source):
    segments_df = jobs.customer_segments(spark, sources[source])
    expected = run_spec(sources[source], "customer_measures")
    assert_same_rows(records(segments_df.drop("segment")), expected)
    customers_pdf = segments_df.toPandas()
    assert customers_pdf.segment.between(0, 4).all()
    if len(customers_pdf) >= 100:
        features = np.log1p(customers_pdf[list(RFM_COLUMNS)].astype(float))
        features = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
        centroids = (
            pd.DataFrame(features).groupby(customers_pdf.segment).mean().to_numpy()
        )
        assert len(centroids) == 5
        nearest_centroid = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_centroid == customers_pdf.segment).mean() >= 0.95
        assert ((features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.4 * (
            features**2
        ).sum()


@pytest.mark.parametrize(
    "totals", [["10"], ["10", "20"], ["10"] * 3, ["10", "10", "20"]], ids=str
)
def test_only_identical_customers_share_segment_in_small_dataset(
    spark, tmp_path, totals
):
    shop = make_base_shop()
    for i, total in enumerate(totals, start=1):
        shop.order(i, _customer_user=str(i), _order_total=total, _order_currency="USD")
    segments = collect_sorted_tuples(
        jobs.customer_segments(spark, shop.write(tmp_path)), "segment"
    )
    assert (len(segments), len(set(segments))) == (len(totals), len(set(totals)))


@pytest.mark.parametrize("source", SOURCES)
def test_recommendations_beat_popularity_baseline(spark, sources, source):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for line in run_spec(sources[source], "sold_goods"):
        if line["customer_id"] and line["order_date"]:
            (train_purchases if line["order_date"] < CUTOFF else holdout_purchases)[
                line["customer_id"]
            ].add(line["sku"])
    buyer_counts = Counter(sku for skus in train_purchases.values() for sku in skus)
    skus_by_popularity = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recs_by_customer = defaultdict(list)
    for customer, *rec in collect_sorted_tuples(
        jobs.product_recommendations(spark, sources[source])
    ):
        recs_by_customer[customer].append(rec)
    assert set(recs_by_customer) <= set(train_purchases)
    hits = baseline_hits = 0
    for customer, purchased_skus in train_purchases.items():
        candidate_skus = [
            sku for sku in skus_by_popularity if sku not in purchased_skus
        ]
        ranks, skus, scores = (
            [rec[i] for rec in recs_by_customer[customer]] for i in range(3)
        )
        assert ranks == list(range(1, len(candidate_skus[:5]) + 1))
        assert len(set(skus) & set(candidate_skus)) == len(skus)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        hits += not holdout_purchases[customer].isdisjoint(skus)
        baseline_hits += not holdout_purchases[customer].isdisjoint(candidate_skus[:5])
    if source == "sf0.1":
        assert hits > 1.1 * baseline_hits


def test_recommendations_match_exact_top_k_of_unpurchased_skus(spark, monkeypatch):
    # Synthetic purchases: customer 0 bought most SKUs in a niche and none of the more popular ones.
    rng = Random(1)
    baskets = [range(100, 170)]
    baskets += [[*range(100, 170), *rng.sample(range(170, 180), 5)] for _ in range(12)]
    baskets += [rng.sample(range(100), 8) for _ in range(400)]
    rows = [
        (customer, f"sku{n}") for customer, basket in enumerate(baskets) for n in basket
    ]
    purchases_df = spark.createDataFrame(rows, "customer_id bigint, sku string")
    original_fit = recommendations._factorised
    models = []
    monkeypatch.setattr(
        recommendations,
        "_factorised",
        lambda interactions_df: models.append(original_fit(interactions_df))
        or models[0],
    )
    recs = collect_sorted_tuples(
        recommendations.recommend(purchases_df), "customer_id", "place", "score"
    )

    def collect_factors_by_key(counts, factors_df):
        sorted_keys = sorted(counts, key=lambda key: (-counts[key], key))
        return {
            sorted_keys[factor_id - 1]: np.array(features)
            for factor_id, features in factors_df.collect()
        }

    buyer_counts = Counter(sku for _, sku in rows)
    purchased_pairs = set(rows)
    user_factors = collect_factors_by_key(
        Counter(customer for customer, _ in rows), models[0].userFactors
    )
    item_factors = collect_factors_by_key(buyer_counts, models[0].itemFactors)
    popularity_weight = recommendations.POPULARITY_WEIGHT / len(baskets)
    expected_scores = []
    for customer in range(len(baskets)):
        candidate_skus = [
            sku for sku in buyer_counts if (customer, sku) not in purchased_pairs
        ]
        scores = [
            user_factors[customer] @ item_factors[sku]
            + popularity_weight * buyer_counts[sku]
            for sku in candidate_skus
        ]
        expected_scores += sorted(scores, reverse=True)[:5]
    np.testing.assert_allclose(
        [score for _, _, score in recs], expected_scores, atol=1e-5
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (jobs.payment_failure_model, CUTOFF, ["label"]),
        (jobs.product_recommendations, CUTOFF, []),
        (jobs.sku_demand_forecast, datetime(2024, 12, 2), ["actual"]),
    ],
    ids=["risk", "recommendations", "forecast"],
)
def test_orders_after_cutoff_do_not_leak_into_training(
    spark, sources, tmp_path, job, cutoff, outcome
):
    shop = make_edge_case_shop()
    shop.rows["posts"] = [
        (
            post_id,
            post_date,
            "wc-failed" if post_date and post_date >= cutoff else status,
            *rest,
        )
        for post_id, post_date, status, *rest in shop.rows["posts"]
    ]
    original_df = job(spark, sources["odd"])
    modified_df = job(spark, shop.write(tmp_path))
    assert (
        collect_sorted_tuples(original_df.drop(*outcome))
        == collect_sorted_tuples(modified_df.drop(*outcome))
        != []
    )


def test_injected_anomalies_rank_first_in_review_queue(spark, tmp_path):
    shop = make_base_shop()
    default_meta = {
        "_order_total": "30",
        "_payment_method": "card",
        "_shipping_city": "Springfield",
    }
    for i in range(1, 101):
        meta_overrides = {
            3: {"_shipping_city": " "},
            4: {"_payment_method": "barter"},
        }.get(i, {})
        line_overrides = {
            1: {"qty": "900", "total": "27000"},
            2: {"total": "0.01"},
        }.get(i, {})
        shop.order(i, **default_meta | meta_overrides)
        shop.line(i, i, 501, **line_overrides)
        if i > 10:
            shop.record(i, "regular")
    review_queue_df = jobs.order_anomaly_review(spark, shop.write(tmp_path))
    assert collect_sorted_tuples(review_queue_df, "place", "order_id", "reasons") == [
        (1, 1, ["quantity"]),
        (2, 2, ["unit_price"]),
        (3, 3, ["address"]),
        (4, 4, ["payment"]),
        *[(i, i, []) for i in range(5, 11)],
    ]
