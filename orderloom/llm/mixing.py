"""Temperature-based sampling of sources under a token budget.

A source's weight is its token share raised to an exponent: 1 preserves the natural distribution,
and 0 weights all sources uniformly. The exponent is found by bisection. Each source then fills its
quota over one or more epochs. Each epoch randomly reorders the source's blocks and the documents
within each block, so no task has to sort an entire source.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.functions.text import quoted
from orderloom.llm.corpus import deduplicate_by_id
from orderloom.operators.joins import id_salt, salted_join

log = logging.getLogger(__name__)

# Approximate number of documents per block and blocks per bucket.
DOCUMENTS_PER_BLOCK = 128
BLOCKS_PER_BUCKET = 16_384
BISECTION_STEPS = 50
# A source is minor if it is below this fraction of the token-weighted geometric mean source size.
MINOR_SOURCE_THRESHOLD = 0.05


@dataclass(frozen=True)
class MixTarget:
    """Token budget and uniformity targets for a source mixture.

    ``budget`` is a multiple of the corpus token count. The distribution is flattened until its
    entropy is ``entropy`` times that of a uniform one, subject to no source exceeding
    ``max_epochs``. A natural distribution that already meets the entropy target is unchanged.

    If ``budget`` is None, it is determined by water-filling. Sources up to a size threshold (the
    level) are sampled for ``max_epochs``, and larger ones are downsampled to their flattened weight.
    Minor sources always get ``max_epochs`` and count toward the entropy only as one pooled source,
    if at all, so a tiny outlier does not reduce the other quotas. The level is raised, at the cost
    of some entropy, until at least ``min_share`` of the maximum possible tokens is sampled.
    """

    budget: float | None = 1.0
    entropy: float = 0.98
    max_epochs: float = 4.0
    min_share: float = 0.5

    def __post_init__(self) -> None:
        budget = self.max_epochs if self.budget is None else self.budget
        if not 0 < budget <= self.max_epochs:
            raise ValueError("budget must be positive and within max_epochs")
        if not (0 <= self.entropy <= 1 and 0 <= self.min_share <= 1):
            raise ValueError("entropy and min_share must be from 0 to 1")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sample with ``doc_id``, ``source``, ``n_tokens`` and zero-based ``epoch``.

    ``weight`` is the source's fraction of the budget. ``progress`` is the sample's start offset as
    a fraction of the source's quota, from 0 to 1, so ordering by it interleaves sources evenly. A
    sample is included if at least half of it fits, so each source is within half a document of its
    quota.

    ``tokens`` is the per-row token count, by default the word count of ``text``. Documents without
    tokens are never sampled. Null is treated as a regular source. Rows with a null id are dropped,
    duplicate ids resolve to the greatest text, and other columns are ignored. Long texts are never
    truncated, and empty input returns no rows.
    """
    tokens = word_count("text") if tokens is None else tokens
    token_counts = deduplicate_by_id(docs).select(
        "doc_id", "source", tokens.cast("bigint").alias("n_tokens")
    )
    doc_sizes = (
        stage(token_counts)
        .where("n_tokens > 0")
        .withColumn("group", F.struct("source"))
    )
    quotas = stage(compute_source_quotas(doc_sizes, target))

    with_quotas = salted_join(doc_sizes, quotas, ["group"], id_salt("doc_id"))
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("total")).cast("int") - 1
    )
    candidates = with_quotas.withColumns(
        {
            "block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")),
            "epoch": F.explode(epochs),
        }
    )
    block_keys = ["group", "epoch", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy(
        _random_key(seed, "doc_id"), "doc_id"
    )
    start = F.col("block_start") + _exclusive_cumsum("n_tokens", block_window)
    with_offsets = candidates.join(
        _block_offsets(candidates, seed), block_keys
    ).withColumn("start", start)
    return with_offsets.where(
        F.col("start") + F.col("n_tokens") / 2 <= F.col("quota")
    ).select(
        *("doc_id", "source", "n_tokens", "epoch", "weight"),
        (F.col("start") / F.col("quota")).alias("progress"),
    )


def sample_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return the document row for each ``mix_sources`` sample, with the schema of ``docs``."""
    sampled_ids = mix_sources(docs, target, seed=seed).select("doc_id")
    return (
        deduplicate_by_id(docs)
        .join(sampled_ids, "doc_id")
        .select(*map(quoted, docs.columns))
    )


def compute_source_quotas(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the token ``total``, ``blocks``, ``weight`` and token ``quota`` per ``group``.

    Bisection needs only a histogram of source sizes. A corpus of n tokens has fewer than sqrt(2n)
    distinct source sizes, regardless of the number of sources.
    """
    sources = doc_sizes.groupBy("group").agg(
        F.sum("n_tokens").alias("total"),
        F.ceil(F.count("*") / DOCUMENTS_PER_BLOCK).alias("blocks"),
    )
    histogram = sources.groupBy("total").count().toArrow().sort_by("total")
    totals, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    if not len(totals):
        return sources.withColumns({"weight": F.lit(0.0), "quota": F.lit(0.0)})
    if target.budget is None:
        exponent, level = fit_level(totals, counts, target)
        quotas = target.max_epochs * _target_sizes(totals, exponent, level)
        sampling_rate = F.pow(
            F.greatest(F.col("total") / level, F.lit(1.0)), exponent - 1
        )
        quota = target.max_epochs * F.col("total") * sampling_rate
    else:
        exponent = fit_exponent(totals, counts, target)
        scale = float(target.budget * (counts @ totals) / (counts @ totals**exponent))
        quotas = scale * totals**exponent
        quota = scale * F.pow("total", exponent)
    budget = float(counts @ quotas)
    stats = (
        budget / (counts @ totals),
        exponent,
        _entropy(quotas, counts),
        np.log(counts.sum()),
    )
    log.info(
        "drawing %.2f times the tokens at exponent %.2f, entropy %.3f of %.3f", *stats
    )
    return sources.withColumns({"weight": quota / budget, "quota": quota})


def fit_level(
    totals: np.ndarray, counts: np.ndarray, target: MixTarget
) -> tuple[float, float]:
    """Fit the exponent and the largest source size that gets ``max_epochs`` if no budget is set."""
    tokens = counts * totals
    minor_cutoff = MINOR_SOURCE_THRESHOLD * math.exp(
        np.average(np.log(totals), weights=tokens)
    )
    sizes, size_counts = totals[totals >= minor_cutoff], counts[totals >= minor_cutoff]
    if (
        minor_cutoff
        <= (pooled_size := tokens[totals < minor_cutoff].sum())
        < sizes.min()
    ):
        sizes, size_counts = np.append(sizes, pooled_size), np.append(size_counts, 1)
    exponent = fit_exponent(sizes, size_counts, target)

    def interpolate_level(fraction: float) -> float:
        return float(sizes.min() * (sizes.max() / sizes.min()) ** fraction)

    def meets_min_share(fraction: float) -> bool:
        return (
            counts @ _target_sizes(totals, exponent, interpolate_level(fraction))
            >= target.min_share * tokens.sum()
        )

    return exponent, interpolate_level(_bisect_threshold(meets_min_share))


def fit_exponent(totals: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Fit the sampling exponent for ``counts[i]`` sources of ``totals[i]`` tokens each.

    Lowering the exponent increases both the entropy and the smallest source's epoch count.
    """
    if len(totals) < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return totals**exponent / (counts @ totals**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        return _entropy(totals**exponent, counts) < target.entropy * math.log(
            counts.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        quotas = compute_weights(exponent) * target.budget * (counts @ totals)
        return (quotas / totals).max() <= target.max_epochs

    exponent = _bisect_threshold(is_below_target_entropy)
    return (
        exponent
        if target.budget is None
        else max(exponent, _bisect_threshold(is_within_max_epochs))
    )


def _target_sizes(totals: np.ndarray, exponent: float, level: float) -> np.ndarray:
    return totals * np.maximum(totals / level, 1) ** (exponent - 1)


def _entropy(sizes: np.ndarray, counts: np.ndarray) -> float:
    weights = sizes / (counts @ sizes)
    return -counts @ (weights * np.log(weights))


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point where ``predicate`` becomes true; return 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _block_offsets(candidates: DataFrame, seed: int) -> DataFrame:
    """Compute each block's starting token offset within its source, cumulative across epochs.

    Blocks are permuted by hashing them into buckets (the ``shelf`` column) and randomly ordering
    each bucket.
    """
    n_buckets = F.ceil(F.col("blocks") / BLOCKS_PER_BUCKET)
    bucketed = candidates.withColumn(
        "shelf", F.pmod(_random_key(seed, "block"), n_buckets)
    )
    bucket_keys = ["group", "epoch", "shelf"]
    block_totals = bucketed.groupBy(*bucket_keys, "block").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    source_window = Window.partitionBy("group").orderBy("epoch", "shelf")
    bucket_totals = block_totals.groupBy(*bucket_keys).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    bucket_offsets = bucket_totals.select(
        *bucket_keys, _exclusive_cumsum("n_tokens", source_window).alias("start")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        _random_key(seed, "block"), "block"
    )
    start = F.col("start") + _exclusive_cumsum("n_tokens", bucket_window)
    return block_totals.join(bucket_offsets, bucket_keys).select(
        "group", "epoch", "block", start.alias("block_start")
    )


def _random_key(seed: int, column: str) -> Column:
    """Hash ``column`` to a seeded pseudorandom key that varies by source and epoch."""
    return F.xxhash64(F.lit(seed), "group", "epoch", column)


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - F.col(column)
