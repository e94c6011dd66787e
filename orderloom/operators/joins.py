"""Many-to-one joins that handle skewed join keys.

Spark's skew join optimisation does not apply when one side comes directly from an aggregation on
the join key, as nearly every dimension here does. These joins either do not rely on it or are
structured so that it applies. None forces a broadcast without checking its size.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import measured
from orderloom.functions.text import quoted, to_column
from orderloom.operators.bloom import BloomFilter

# Maximum number of tasks over which the rows of one key are distributed.
SALT_BUCKETS = 4096
# Rows whose ids differ only in this many low bits share a salt bucket.
ID_LOCALITY_BITS = 10
# Maximum number of ids to broadcast, about 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000
# Broadcast limit for whole rows. Each cell is estimated as its string size plus CELL_BYTES.
MAX_BROADCAST_BYTES = 64 << 20
CELL_BYTES = 16
# Maximum number of id ranges pushed down to a scan.
MAX_RANGES = 64
# Testing a row against this many ranges takes about as long as reading it.
RANGES_PER_READ = 4

_SALT = "_stripe"
_KEY = "_key"

# Inclusive id ranges.
Ranges = Sequence[tuple[int, int]]


def hash_salt(*columns: Column | str) -> Column:
    """Return a salt that distributes rows evenly by hashing the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALT_BUCKETS))


def id_salt(row_id: str) -> Column:
    """Return a salt that keeps rows with adjacent ids in the same bucket.

    The few rows of a typical key were inserted together and so share one bucket, whereas
    a hot key must span many ids, and therefore many buckets.
    """
    return hash_salt(F.shiftright(row_id, ID_LOCALITY_BITS))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
    roster: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one row per key, salting the join key.

    Each dimension row is replicated only to the salt buckets in which its key occurs. These come
    from ``roster``, an optional cheaper table covering all (key, salt) pairs in ``facts``.
    """
    roster = facts if roster is None else roster
    salted_keys = roster.select(*on, salt.alias(_SALT)).distinct()
    replicas = salted_keys.join(dimension, list(on))
    return facts.withColumn(_SALT, salt).join(replicas, [*on, _SALT], how).drop(_SALT)


def lookup_dimension(
    facts: DataFrame,
    foreign_key: Column,
    dimension: DataFrame,
    key: str,
    spread_by: str,
) -> DataFrame:
    """Left join facts to the dimension row whose ``key`` equals ``foreign_key``.

    Null and 0 mean "none" (a guest, a product without variations) and are always hot keys, so
    they are salted. Joining on the salt also gives each side its own shuffle, which lets Spark
    split any other skewed key, or broadcast the dimension if it is small at runtime.
    """
    n_buckets = F.when(F.col(_KEY) == 0, SALT_BUCKETS).otherwise(1).cast("bigint")
    replicas = dimension.withColumnRenamed(key, _KEY).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    salt = F.when(F.col(_KEY) != 0, 0).otherwise(hash_salt(spread_by))
    salted = facts.withColumn(_KEY, foreign_key).withColumn(_SALT, salt)
    return salted.join(replicas, [_KEY, _SALT], "left").drop(_KEY, _SALT)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its estimated size is within the limit."""
    cells = [f"string({quoted(name)})" for name in df.columns]
    row_size = (
        f"octet_length(concat_ws('', {', '.join(cells)})) + {CELL_BYTES * len(cells)}"
    )
    total_bytes = df.selectExpr(f"sum({row_size})").first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def skew_join_condition(left: str, right: str, key: Sequence[str]) -> list[Column]:
    """Build the condition for joining two aliased tables on a key that may be skewed on the left.

    Spark does not split a skewed partition if a downstream operator could reuse the join's
    partitioning. Also joining on the key's hash prevents that reuse.
    """
    left_keys, right_keys = (
        [F.col(f"{side}.{name}") for name in key] for side in (left, right)
    )
    return [
        F.xxhash64(*left_keys) == F.xxhash64(*right_keys),
        *map(operator.eq, left_keys, right_keys),
    ]


def filter_by_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key also occurs in ``keys``, using a left semi-join."""
    return df.alias("row").join(
        keys.alias("kept"), skew_join_condition("row", "kept", key), "left_semi"
    )


def splittable_join(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns in a way that lets Spark split skewed fact partitions."""
    dimension_cols = [
        f"dimension.{name}" for name in dimension.columns if name not in key
    ]
    condition = skew_join_condition("fact", "dimension", key)
    joined = facts.alias("fact").join(dimension.alias("dimension"), condition, how)
    return joined.select("fact.*", *dimension_cols)


@dataclass(frozen=True)
class IdFilter:
    """A set of ids of any size, used to filter large tables at scan time.

    The ids are counted before being broadcast. If there are too many, a bounded-size ``bloom``
    filter is broadcast instead, and a join removes its few false positives.
    """

    ids: DataFrame
    count: int
    ranges: Ranges
    bloom: BloomFilter | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "IdFilter":
        """Build a filter from a materialised DataFrame, which is read now and on each use."""
        return cls.known(df, column, *df.agg(*id_stats(column)).first())

    @classmethod
    def stored(cls, df: DataFrame, column: str) -> tuple[DataFrame, "IdFilter"]:
        """Materialise ``df`` and build a filter on ``column`` without an extra pass for stats."""
        df, stats = measured(df, *id_stats(column))
        return df, cls.known(df, column, *stats)

    @classmethod
    def known(
        cls,
        df: DataFrame,
        column: str,
        count: int,
        min_id: int | None,
        max_id: int | None,
    ) -> "IdFilter":
        """Like ``of``, but with precomputed ``id_stats`` for the materialised DataFrame."""
        ids = df.select(F.col(column).alias(_KEY)).dropna()
        bloom = (
            BloomFilter.of(ids, _KEY, count).stored()
            if count > MAX_BROADCAST_IDS
            else None
        )
        return cls(ids, count, [(min_id, max_id)] if count else [], bloom)

    def with_gaps(self) -> "IdFilter":
        """Return the filter with its range split at the widest gaps, if there are few enough ids.

        This stops one old id among many new ones from forcing a scan of everything in between.
        Every range is tested on every row read, so splits that skip little data are not made.
        """
        if not 1 < self.count <= MAX_BROADCAST_IDS or len(self.ranges) > 1:
            return self
        ids = np.unique(self.ids.toArrow()[_KEY].to_numpy())
        gaps = np.diff(ids.astype(np.uint64)).astype(float) - 1
        by_width = np.argsort(-gaps)
        covered = (
            len(ids) + np.append(np.cumsum(gaps[by_width][::-1])[::-1], 0)[:MAX_RANGES]
        )
        costs = covered * (RANGES_PER_READ + 1 + np.arange(len(covered)))
        widest_gaps = np.sort(by_width[: np.argmin(costs)])
        splits = [index + 1 for index in widest_gaps if ids[index] + 1 < ids[index + 1]]
        return replace(
            self, ranges=[(int(run[0]), int(run[-1])) for run in np.split(ids, splits)]
        )

    def blurred(self) -> "IdFilter":
        """Return a Bloom-backed copy with a much smaller broadcast, for rows joined afterwards."""
        return replace(
            self, bloom=self.bloom or BloomFilter.of(self.ids, _KEY, self.count)
        )

    def may_hold(self, column: Column | str) -> Column:
        """Return a membership predicate, which may have false positives with a Bloom filter.

        The ranges are pushed down to the scan, which can skip files and pages outside them.
        """
        value = to_column(column)
        is_member = (
            self.bloom.may_hold(value)
            if self.bloom
            else value.isin(F.broadcast(self.ids))
        )
        return in_ranges(value, self.ranges) & is_member

    def rows_of(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows whose id is in the set."""
        return self.without_strangers(df.where(self.may_hold(column)), column)

    def without_strangers(self, candidates: DataFrame, column: str) -> DataFrame:
        """Remove Bloom filter false positives from rows already filtered by ``may_hold``."""
        return (
            filter_by_keys(candidates, self.ids.toDF(column), [column])
            if self.bloom
            else candidates
        )

    def rows_without(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose id is not in the set. Bloom filter negatives skip the shuffle."""
        ids = self.ids.toDF(column)
        cols = [quoted(name) for name in df.columns]
        if not self.bloom:
            return df.join(F.broadcast(ids), column, "left_anti").select(*cols)
        candidates = df.where(self.bloom.may_hold(column))
        false_positives = candidates.join(ids, column, "left_anti").select(*cols)
        return df.where(~self.bloom.may_hold(column)).union(false_positives)


def in_ranges(column: Column | str, ranges: Ranges) -> Column:
    """Return a predicate that is true when the value is in any of the inclusive ranges."""
    predicates = [to_column(column).between(*bounds) for bounds in ranges]
    return reduce(operator.or_, predicates, F.lit(False))


def id_stats(column: Column | str) -> list[Column]:
    """Return the count, min and max aggregate expressions for an id column."""
    return [F.count(column), F.min(column), F.max(column)]
