"""Test the quality classifier's components against their definitions, and its held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs, quality
from orderloom.llm.corpus import read_table
from orderloom.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_fit,
    with_quality,
)
from orderloom.llm.text_statistics import STATISTICS, text_statistics
from tests.compare import collect_sorted_tuples
from tests.llm.texts import SCHEMA, make_random_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    empty_stats, null_stats, text_stats = text_statistics(
        pa.array(["", None, "Go go go go, 42!\n#"])
    )
    assert not empty_stats.any() and not null_stats.any()
    actual = dict(zip(STATISTICS, text_stats, strict=True))
    assert np.expm1(
        [actual.pop("log_words"), actual.pop("log_word_length")]
    ) == pytest.approx([6, 3])
    byte_fractions = np.array([7, 1, 2, 4, 1, 0, 1, 1, 1]) / 18
    assert np.square([*actual.values()]) == pytest.approx(
        [*byte_fractions, 2 / 6, 2 / 6, 2 / 6, 0]
    )


def test_fourier_features_approximate_gaussian_kernel():
    scales = np.array([1.0, 10.0, 0.1, 2.0])
    points = np.random.default_rng(1).standard_normal((20, 4))
    features = FourierFeatures.draw(scales, 20_000, 1.0, seed=0)(points * scales)
    kernel = np.exp(
        -np.square(points[:, None] - points).sum(axis=2) / (2 * len(scales))
    )
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_fit_pools_bins_by_weight():
    scores, rates = isotonic_fit(
        np.arange(4.0), np.array([0, 0.8, 0.4, 1]), np.array([1, 1, 3, 1])
    )
    assert (scores.tolist(), rates.tolist()) == (
        [0, 1.75, 3],
        pytest.approx([0, 0.5, 1]),
    )


def test_distributed_ridge_fit_matches_local_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 25)
    rng = Random(1)
    rows = [
        (n, make_random_text(rng, rng.randrange(20, 90), 10**6 if n % 3 else 3))
        for n in range(120)
    ]
    rows += [(120, None), (121, ""), (122, make_random_text(rng, 100_000)), rows[0]]
    labels = [(n, int(n % 3 > 0)) for n in range(123)] + [
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "no id")], SCHEMA)
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), penalty=0.5
    )

    design = model.features(text_statistics(pa.array([text for _, text in rows])))
    target = np.array([n % 3 > 0 for n, _ in rows], float)
    regularized_gram = design.T @ design + 0.5 * np.eye(design.shape[1])
    moments = design.T @ (target - target.mean())
    assert model.weights == pytest.approx(np.linalg.solve(regularized_gram, moments))
    scored_rows = with_quality(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(scored_rows) == len(rows) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(row.predicted == (row.doc_id % 3 > 0) for row in scored_rows[:120])


def test_calibration_scores_match_leave_one_out_refits(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((40, len(STATISTICS)))
    labels = (points[:, 0] + rng.standard_normal(40) > 0).astype(float)
    features = FourierFeatures.draw(np.ones(len(STATISTICS)), 64, 1.0, seed=0)
    base_rate = labels.mean()
    design = features(points)

    def fit_ridge(subset):
        inverse = np.linalg.inv(design[subset].T @ design[subset] + np.eye(64))
        return inverse @ design[subset].T @ (labels[subset] - base_rate), inverse

    rows = [*zip(points.tolist(), labels.tolist(), strict=True)]
    examples_df = spark.createDataFrame(rows, "statistics array<double>, label double")
    result_df = quality._leave_one_out_scores(
        examples_df, features, base_rate, *fit_ridge(slice(None))
    )
    expected = sorted(
        (design[n] @ fit_ridge(np.arange(40) != n)[0] + base_rate, labels[n])
        for n in range(40)
    )
    np.testing.assert_allclose(collect_sorted_tuples(result_df), expected)


def test_isotonic_fit_matches_max_min_formula():
    scores = np.arange(40.0)
    labels = (np.random.default_rng(3).random(40) < scores / 40).astype(float)
    expected = [
        max(
            min(labels[low:high].mean() for high in range(n + 1, 41))
            for low in range(n + 1)
        )
        for n in range(40)
    ]
    centres, rates = isotonic_fit(scores, labels, np.ones(40))
    assert np.unique(rates) == pytest.approx(np.unique(expected))
    assert rates == pytest.approx(np.interp(centres, scores, expected))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_training_data_yields_constant_score(spark, labels, score):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "!!!")], SCHEMA)
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_sorted_tuples(with_quality(docs, model), "score") == [(score,)] * 3
    assert with_quality(docs.limit(0), model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sources, tmp_path
):
    source = sources["sf0.1"]
    scores = collect_sorted_tuples(jobs.quality_scores(spark, source))
    labels_df = read_table(spark, source, "labels")
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, held_out, _, _ in scores
    )
    true_labels = dict(collect_sorted_tuples(labels_df, "doc_id", "quality"))
    eval_rows = [
        (true_labels[n], score, predicted)
        for n, held_out, score, predicted in scores
        if held_out and n in true_labels
    ]
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for label, _, predicted in eval_rows
                    if label == class_label
                ]
            )
            > 0.95
        )
    assert np.mean([(label - score) ** 2 for label, score, _ in eval_rows]) < 0.01

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = read_table(spark, source, "documents").select("doc_id", "text")
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = collect_sorted_tuples(jobs.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-6
    )
