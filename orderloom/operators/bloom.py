"""A blocked Bloom filter of ids, built by an aggregation and probed by a broadcast semi-join.

Each id hashes to one block of eight 64-bit words and sets one bit per word. Each block is a row,
so a probe is a single hash table lookup, and both steps run in Spark's generated code.

Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.functions.text import ColumnOrName, to_column

# This load gives a false positive rate of about 1 in 300.
IDS_PER_BLOCK = 40
# Maximum number of blocks to broadcast, about 100 MB as a hash table.
MAX_BLOCKS = 1 << 20

_BLOCK = "_bloom_block"
_WORDS = [f"_bloom_word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose ``blocks`` has at most ``size`` rows, regardless of the number of ids.

    If the ids exceed the maximum capacity, their lowest ``dropped_bits`` bits are discarded so
    that adjacent ids share an entry. This keeps the filter selective for clustered ids.
    """

    blocks: DataFrame
    size: int
    dropped_bits: int

    @classmethod
    def of(cls, df: DataFrame, column: str, count: int) -> "BloomFilter":
        """Build a filter from a column with at most ``count`` distinct ids."""
        dropped_bits = 0
        capacity = MAX_BLOCKS * IDS_PER_BLOCK
        if count > capacity:
            shifts = range(0, 64, 3)
            id_counts = df.agg(
                *[F.approx_count_distinct(F.shiftright(column, n)) for n in shifts]
            )
            choices = zip(shifts, id_counts.first(), strict=True)
            dropped_bits, count = next(
                choice for choice in choices if choice[1] <= capacity
            )
        size = min(count // IDS_PER_BLOCK + 1, MAX_BLOCKS)
        block, masks = _block_and_bits(F.col(column), size, dropped_bits)
        words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
        return cls(df.groupBy(block.alias(_BLOCK)).agg(*words), size, dropped_bits)

    def stored(self) -> "BloomFilter":
        """Return a materialised copy of the filter for reuse across queries."""
        return replace(self, blocks=stage(self.blocks))

    def may_hold(self, column: ColumnOrName) -> Column:
        """Return a membership predicate with few false positives and no false negatives."""
        block, masks = _block_and_bits(
            to_column(column).outer(), self.size, self.dropped_bits
        )
        matches = F.col(_BLOCK) == block
        for word, mask in masks.items():
            matches &= F.col(word).bitwiseAND(mask) != 0
        return F.broadcast(self.blocks).where(matches).exists()


def _block_and_bits(
    value: Column, size: int, dropped_bits: int
) -> tuple[Column, dict[str, Column]]:
    """Return an id's block index and its bit mask for each word."""
    entry = F.shiftright(value.cast("bigint"), dropped_bits)
    bit_hash = F.xxhash64(entry, F.lit(1))
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORDS))
    )
    masks = {word: F.call_function("shiftleft", one, next(offsets)) for word in _WORDS}
    return F.pmod(F.xxhash64(entry), F.lit(size)), masks
