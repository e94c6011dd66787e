"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to a small linear system. Each partition contributes partial sums to that system, so all
labelled rows are used, and only the system and a fixed number of score bins reach the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import workspace
from orderloom.llm.arrays import list_values, to_list_array
from orderloom.llm.text_statistics import STATISTICS, text_statistics
from orderloom.operators.joins import IdFilter

# Documents that score below this threshold are rejected.
MIN_SCORE = 0.3
# Target rows per task, to amortise the full copy of the linear system that each task emits.
ROWS_PER_TASK = 20_000
# Number of calibration bins for ridge scores from -0.5 to 1.5.
CALIBRATION_BINS = 2000


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, count: int, width: float, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` features for a kernel with bandwidth ``width * sqrt(len(stddevs))``."""
        rng = np.random.default_rng(seed)
        bandwidth = (
            width * np.sqrt(len(stddevs)) * np.where(stddevs > 1e-9, stddevs, np.inf)
        )
        frequencies = rng.standard_normal((len(stddevs), count)) / bandwidth[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null is scored as empty text."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.features(text_statistics(texts)) @ self.weights + self.base_rate
            )
            return pa.array(np.interp(ridge_scores, *self.curve))

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    kernel_width: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Every joined row with a label of 0 or 1 is a training example, including duplicates. No other
    column is read. If the examples contain only one class, every text gets that label as its
    score. If there are no examples, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            len(STATISTICS) * np.arange(len(texts) + 1), text_statistics(texts).ravel()
        )

    typed_labels = labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    candidate_docs = docs.where(IdFilter.of(typed_labels, "doc_id").may_hold("doc_id"))
    # Compute the statistics before the join to avoid shuffling the texts.
    doc_stats = candidate_docs.select(
        "doc_id", statistics_udf("text").alias("statistics")
    )
    joined = doc_stats.join(typed_labels.where("label IN (0, 1)"), "doc_id")
    with workspace(docs.sparkSession) as work:
        examples = work.stage(joined.select("statistics", "label"))
        stddev_exprs = [
            F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
        ]
        summary = examples.agg(F.count("*"), F.avg("label"), F.array(stddev_exprs))
        count, base_rate, stddevs = summary.first()
        stddevs = np.array([stddev or 0.0 for stddev in stddevs])
        features = FourierFeatures.draw(stddevs, n_features, kernel_width, seed)
        if not count:
            return QualityModel(
                features, np.zeros(n_features), 0.5, (np.zeros(1), np.full(1, 0.5))
            )

        repartitioned = examples.repartition(count // ROWS_PER_TASK + 1)
        gram, moments = _normal_equations(repartitioned, features, base_rate)
        inverse = np.linalg.inv(gram + penalty * np.eye(n_features))
        weights = inverse @ moments
        scores = _leave_one_out_scores(examples, features, base_rate, weights, inverse)
        return QualityModel(
            features, weights, base_rate, _fit_calibration_curve(scores)
        )


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 or 0), replacing any existing columns with those names.

    Null is scored as empty text, and long texts are not truncated. Empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged. Rows are scored independently."""
    return docs.where(model.score("text") >= min_score)


def isotonic_fit(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on the bins and return each pool's mean score and rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, counts * scores, counts * rates]):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, positives = np.transpose(pools)
    return score_sums / counts, np.clip(positives / counts, 0, 1)


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> np.ndarray:
    return features(list_values(batch["statistics"]).reshape(-1, len(STATISTICS)))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X.T @ X`` and ``X.T @ y`` for the design matrix X and the centred labels y."""
    n_features = len(features.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack(
                [design, batch["label"].to_numpy() - base_rate]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = examples.mapInArrow(compute_partial_sums, "cell bigint, value double")
    totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    system = totals["value"].to_numpy().reshape(n_features, n_features + 1)
    return system[:, :-1], system[:, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Compute each example's leave-one-out score, so calibration needs no holdout set."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = _build_design_matrix(batch, features)
            label = batch["label"].to_numpy()
            leverage = (design @ inverse * design).sum(axis=1)
            residual = (label - base_rate - design @ weights) / (1 - leverage)
            yield pa.record_batch({"score": label - residual, "label": label})

    return examples.mapInArrow(score_batches, "score double, label double")


def _fit_calibration_curve(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    score_bin = F.width_bucket("score", F.lit(-0.5), F.lit(1.5), CALIBRATION_BINS)
    bins = (
        scores.groupBy(score_bin)
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
        .collect()
    )
    return isotonic_fit(*np.array(sorted(bins)).T[1:])
