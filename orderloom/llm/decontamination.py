"""Detect short test items inside long documents using native Spark expressions.

An item's containment in a document is the fraction of its word shingles found in that document.
Comparing two MinHash sketches cannot estimate this, because a long document's sketch carries almost
no information about a short passage. Instead, only items are sketched, and their min-hashes are
looked up in the document's shingle hashes: each matches with probability equal to the containment
(Koslicki and Zabeti, "Improving MinHash via the Containment Index", 2019).

Items are partitioned by size, as in the LSH Ensemble of Zhu et al. (2016). A partition's upper size
bound determines its sketch length, so that no item meeting the threshold can miss on every
min-hash. Its lower bound prunes documents that are too short, and its largest min-hash prunes
shingles before the lookup. Candidates are then verified against the actual shingles.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage, workspace
from orderloom.llm.corpus import deduplicate_by_id
from orderloom.operators.joins import IdFilter, splittable_join

# Lowercased text is split on this pattern, so matching ignores case, whitespace and punctuation.
WORD_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
# A shingle that appears in more than this many items is treated as boilerplate.
COMMON_SHINGLE_ITEM_THRESHOLD = 16


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has ``percent`` of the item's ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def may_lack(self, size: Column) -> Column:
        """Return the maximum number of missing shingles allowed for an item of this size."""
        return F.floor(size * (100 - self.percent) / 100)


def find_contained_items(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair meeting the rule, with its exact ``containment``.

    An item shorter than the shingle width must match in full. Null texts and texts without words
    never match. Documents with a null id are dropped, and duplicate ids are deduplicated by keeping
    the greatest text. For a duplicate item id, every text is searched and the best match is used.
    Other columns are ignored. Long texts are not truncated. The result is empty if either input is
    empty.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as work:
        index = work.stage(_build_item_index(items, rule))
        min_hashes = work.stage(_min_hashes(index, rule))
        candidates = work.stage(_find_candidates(texts, min_hashes, rule))
        return stage(_verify_candidates(candidates, texts, index, rule))


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the ``contaminated`` flag, match count (``n_items``) and best match per ``doc_id``.

    The best match is reported as ``item_id`` and ``containment`` (null and 0 for a clean document).
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("rank"), "item_id"))
    match_summary = (
        find_contained_items(docs, items, rule)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.rank"), F.lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the documents that contain no item, deduplicated by id and with all columns."""
    contaminated_ids = IdFilter.of(find_contained_items(docs, items, rule), "doc_id")
    return contaminated_ids.rows_without(deduplicate_by_id(docs), "doc_id")


def _tokenize(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), WORD_SEPARATORS), "").alias(
        "words"
    )


def _shingle_starts() -> Column:
    return F.sequence(F.lit(0), F.size("words") - F.col("width"))


def _shingle_hash(start: Column, rule: ContainmentRule) -> Column:
    """Hash the shingle at ``start``. Words past its ``width`` become null, which xxhash64 skips."""
    words = [F.get("words", start + offset) for offset in range(rule.width)]
    return F.xxhash64(
        *[F.when(F.col("width") > offset, word) for offset, word in enumerate(words)]
    )


def _shingles() -> Column:
    def build_shingle(start: Column) -> Column:
        return F.array_join(F.slice("words", start + 1, F.col("width")), " ")

    return F.transform(_shingle_starts(), build_shingle)


def _build_item_index(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return ``shingles``, ``hashes`` and ``width`` for each item text, keyed by ``entry``."""
    tokenized = (
        items.select("item_id", _tokenize("text")).distinct().where(F.size("words") > 0)
    )
    hashes = F.transform(_shingle_starts(), lambda start: _shingle_hash(start, rule))
    return tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(rule.width))
    ).select(
        *("item_id", F.xxhash64("item_id", "words").alias("entry"), "width"),
        F.array_distinct(_shingles()).alias("shingles"),
        F.array_distinct(hashes).alias("hashes"),
    )


def _min_hashes(index: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per ``hash`` in each entry's sketch, with its size partition and ``min_hits``.

    Sketches are twice the minimum length so that multiple hits can be required. Shingles common to
    many items, such as a prompt template, are ranked last so that a document containing them does
    not become a candidate for all of those items.
    """
    size = F.size("hashes")
    size_bound = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("bigint")
    sketch_length = F.least(size, 2 * rule.may_lack(size_bound) + 1)
    hashes = index.select(
        *(
            "entry",
            "width",
            size_bound.alias("size_bound"),
            sketch_length.alias("length"),
        ),
        (sketch_length - rule.may_lack(size)).alias("min_hits"),
        (size - rule.may_lack(size) + F.col("width") - 1).alias("min_words"),
        F.explode("hashes").alias("hash"),
    )
    boilerplate_flags = hashes.groupBy("hash").agg(
        (F.count("*") > COMMON_SHINGLE_ITEM_THRESHOLD).alias("is_stock")
    )
    rank = F.row_number().over(Window.partitionBy("entry").orderBy("is_stock", "hash"))
    ranked = splittable_join(hashes, boilerplate_flags, ["hash"]).withColumn(
        "place", rank
    )
    return ranked.where(F.col("place") <= F.col("length"))


def _find_candidates(
    texts: DataFrame, min_hashes: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the document-entry pairs that share at least ``min_hits`` min-hashes."""
    # There is at most one partition per power of two, and one per narrower width.
    partitions = (
        min_hashes.groupBy("width", "size_bound")
        .agg(F.min("min_words").alias("min_words"), F.max("hash").alias("ceiling"))
        .collect()
    )

    def matches_partition(partition: Row) -> Column:
        is_eligible = (F.col("width") == partition.width) & (
            F.size("words") >= partition.min_words
        )
        return is_eligible & (F.col("hash") <= partition.ceiling)

    widths = F.lit(sorted({partition.width for partition in partitions})).cast(
        "array<int>"
    )
    probes = (
        texts.select("doc_id", _tokenize("text"))
        .withColumn("width", F.explode(widths))
        .where(F.size("words") >= F.col("width"))
        .withColumn("start", F.explode(_shingle_starts()))
        .withColumn("hash", F.explode(F.array(_shingle_hash(F.col("start"), rule))))
        .where(reduce(operator.or_, map(matches_partition, partitions), F.lit(False)))
    )
    prefiltered = probes.where(IdFilter.of(min_hashes, "hash").may_hold("hash"))
    hits = splittable_join(
        prefiltered.select("doc_id", "hash").distinct(), min_hashes, ["hash"]
    )
    hit_counts = hits.groupBy("doc_id", "entry", "width", "min_hits").count()
    return hit_counts.where(F.col("count") >= F.col("min_hits")).select(
        "doc_id", "entry", "width"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, index: DataFrame, rule: ContainmentRule
) -> DataFrame:
    candidate_docs = IdFilter.of(candidates, "doc_id").rows_of(texts, "doc_id")
    widths = candidates.select("doc_id", "width").distinct()
    tokenized = candidate_docs.join(widths, "doc_id").select(
        "doc_id", "width", _tokenize("text")
    )
    doc_shingles = tokenized.select("doc_id", "width", _shingles().alias("found"))

    pairs = splittable_join(
        candidates, index.select("entry", "item_id", "shingles"), ["entry"]
    )
    scores = splittable_join(pairs, doc_shingles, ["doc_id", "width"]).select(
        "doc_id",
        "item_id",
        (F.size(F.array_intersect("found", "shingles")) / F.size("shingles")).alias(
            "containment"
        ),
    )
    best_scores = scores.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )
    return best_scores.where(F.col("containment") >= rule.percent / 100)
