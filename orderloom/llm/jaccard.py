"""Exact n-gram Jaccard self-join using vertical partitioning.

The n-gram hash space is partitioned into fragments, and each document's set into the corresponding
segments. Partial overlaps are computed per fragment and summed per pair (Rong et al., "Fast and
Scalable Distributed Set Similarity Joins", ICDE 2017).

Prefix filtering limits candidates to pairs that share one of their rarest n-grams, with no false
negatives. ``jaccard_join`` returns every matching pair. Deduplication needs only the connected
components, so ``jaccard_components`` skips pairs already known to be connected: each document with
a rare n-gram is first compared with one other document containing it, and after that only documents
in different groups are compared. The cost of a near-duplicate group is then linear in its size.

Templated texts have no rare n-grams, so their hot keys would cause an all-pairs comparison.
However, two sets that differ in d n-grams have an identical segment if there are more than d
fragments (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006). Such
documents are joined on segment hashes instead when that is cheaper, again with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace, stage, workspace
from orderloom.llm.arrays import (
    Columns,
    Texts,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    run_start_mask,
    to_list_array,
)
from orderloom.llm.corpus import Corpus, deduplicate_by_id
from orderloom.llm.graph import link_components
from orderloom.llm.postings import process_shared_postings
from orderloom.llm.words import BYTES_PER_WORD, Hashes, word_hashes
from orderloom.operators.joins import IdFilter, splittable_join

NUM_FRAGMENTS = 8
# Bits per document sketch. Each bit covers a narrow range of the n-gram hash space.
SKETCH_BITS = 1024
# Approximate documents per tile when distributing one n-gram's postings across tasks.
TILE_DOCUMENTS = 256
# Allowed fragment counts for partitioning the sets of documents with hot keys.
FINE_FRAGMENT_COUNTS = np.unique(np.ceil(1.25 ** np.arange(99))).astype(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Match threshold: at least ``percent`` Jaccard similarity over ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def sets(self, texts: Texts) -> Hashes:
        """Return each text's distinct shingles, sorted by hash."""
        return word_hashes(texts).shingles(self.width).distinct()

    def is_met(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


@dataclass(frozen=True)
class JaccardJoin:
    """All matching pairs in a corpus. Exact duplicates are represented by their smallest id."""

    # Matching representatives a < b, with their set overlap and jaccard similarity.
    pairs: DataFrame
    # One row per doc_id, with its representative and set size (n_shingles).
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the number of other documents each ``doc_id`` matches, as ``n_links``."""
        copy_counts = self.members.groupBy("representative").agg(
            F.count("*").alias("copies")
        )
        edges = self.pairs.select("a", "b").union(self.pairs.select("b", "a"))
        near_matches = splittable_join(
            edges, copy_counts.toDF("b", "copies"), ["b"]
        ).select("a", "copies")
        exact_matches = copy_counts.select(
            "representative", (F.col("copies") - 1).alias("links")
        )
        totals = (
            exact_matches.union(near_matches)
            .groupBy("representative")
            .agg(F.sum("links").alias("n_links"))
        )
        return splittable_join(self.members, totals, ["representative"]).select(
            "doc_id", "n_links"
        )


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> JaccardJoin:
    """Return all matching pairs of distinct texts and each document's representative.

    Edge cases are handled as in ``jaccard_components``; a text without words represents only
    itself. The number of pairs is quadratic in the number of near duplicates, so prefer
    ``jaccard_components`` when only the groups are needed.
    """
    with workspace(docs.sparkSession) as work:
        corpus = Corpus.of(docs, work)
        sizes, prefixes, segments = _build_index(corpus, similarity, work)
        empty_roots = docs.sparkSession.range(0).selectExpr("id AS node", "id AS root")
        postings = work.stage(_cross_group_postings(prefixes, empty_roots, similarity))
        postings = _rekey_hot_keys(postings, corpus, similarity, work)
        sketched = work.stage(
            _with_sketches(postings, corpus.texts_of(prefixes), similarity)
        )
        pairs = _verify_pairs(
            _pairs_across_groups(sketched, similarity), segments, similarity
        ).select(
            *(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "overlap"),
            F.expr("overlap / (size_a + size_b - overlap) AS jaccard"),
        )
        representative = F.coalesce(
            F.when(F.col("size") > 0, F.col("original_id")), "doc_id"
        )
        members = sizes.join(corpus.copies, "doc_id", "left").select(
            "doc_id",
            representative.alias("representative"),
            F.col("size").alias("n_shingles"),
        )
        return JaccardJoin(stage(pairs), stage(members))


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, set size (``n_shingles``) and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. A text shorter than
    the shingle width forms a single shingle. Null texts and texts without words have no shingles
    and never match. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    with workspace(docs.sparkSession) as work:
        corpus = Corpus.of(docs, work)
        sizes, prefixes, segments = _build_index(corpus, similarity, work)
        roots = _find_component_roots(corpus, prefixes, segments, similarity, work)
        return stage(_assign_components(sizes, roots, corpus.copies))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Edge cases are handled as in ``jaccard_components``, so all texts without words are kept.
    """
    components = jaccard_components(docs, similarity)
    duplicate_ids = IdFilter.of(
        components.where(F.col("doc_id") != F.col("component_id")), "doc_id"
    )
    return duplicate_ids.rows_without(deduplicate_by_id(docs), "doc_id")


def _build_index(
    corpus: Corpus, similarity: Similarity, work: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage all set sizes, plus the prefixes and segments of candidate documents."""
    schema = "doc_id bigint, size bigint"
    sizes = work.stage(corpus.texts.mapInArrow(partial(_set_sizes, similarity), schema))
    prefixes = work.stage(_build_prefixes(corpus, sizes, similarity))
    schema = "doc_id bigint, fragment int, segment array<bigint>"
    segments = corpus.texts_of(prefixes).mapInArrow(
        partial(_split_into_segments, similarity), schema
    )
    return sizes, prefixes, work.stage(segments)


def _set_sizes(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        sizes = similarity.sets(Texts.of(batch["text"])).counts
        yield pa.record_batch({"doc_id": batch["doc_id"], "size": sizes})


def _build_prefixes(
    corpus: Corpus, sizes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each candidate document's ``size`` and ``prefix`` (its rarest shared n-grams).

    N-grams are ordered by corpus frequency. Those unique to the document sort first and are
    dropped, leaving ``n_shared``. For most documents, this leaves the prefix empty.
    """

    def extract_ngrams(ids: np.ndarray, texts: Texts) -> tuple[np.ndarray, Columns]:
        sets = similarity.sets(texts)
        return sets.values, {"doc_id": np.repeat(ids, sets.counts)}

    def select_rarest_ngrams(postings: Columns) -> pa.Table:
        """Select each document's prefix, sized as if all of its n-grams were shared."""
        order = np.lexsort((postings["key"], postings["count"], postings["doc_id"]))
        doc_starts = np.flatnonzero(run_start_mask(postings["doc_id"][order]))
        n_shared = np.diff(doc_starts, append=len(order))
        prefix_len = n_shared * (100 - similarity.percent) // 100 + 1
        keys = to_list_array(
            lengths_to_offsets(prefix_len),
            postings["key"][order[ranges(doc_starts, prefix_len)]],
        )
        ids = postings["doc_id"][order[doc_starts]]
        return pa.table({"doc_id": ids, "n_shared": n_shared, "prefix": keys})

    schema = "doc_id bigint, n_shared bigint, prefix array<bigint>"
    estimated_postings = corpus.n_bytes / BYTES_PER_WORD
    prefixes = process_shared_postings(
        corpus.originals,
        extract_ngrams,
        {},
        estimated_postings,
        select_rarest_ngrams,
        schema,
    )
    prefix_len = (
        F.col("n_shared") - F.ceil(F.col("size") * similarity.percent / 100) + 1
    )
    candidates = prefixes.join(sizes, "doc_id").where(prefix_len > 0)
    return candidates.withColumn("prefix", F.slice("prefix", 1, prefix_len.cast("int")))


def _find_component_roots(
    corpus: Corpus,
    prefixes: DataFrame,
    segments: DataFrame,
    similarity: Similarity,
    work: Workspace,
) -> DataFrame:
    """Return ``node`` and ``root`` for each distinct text connected to a smaller id."""

    def stage_verified_edges(pairs: DataFrame) -> DataFrame:
        return work.stage(_verify_pairs(pairs, segments, similarity).select("a", "b"))

    roots = link_components(
        stage_verified_edges(_pairs_with_leaders(prefixes, similarity))
    )
    cross_group = work.stage(_cross_group_postings(prefixes, roots, similarity))
    if cross_group.isEmpty():
        return roots
    postings = _rekey_hot_keys(cross_group, corpus, similarity, work)
    sketched = work.stage(
        _with_sketches(postings, corpus.texts_of(cross_group), similarity)
    )
    new_edges = stage_verified_edges(_pairs_across_groups(sketched, similarity))
    return roots if new_edges.isEmpty() else link_components(roots.union(new_edges))


def _split_into_segments(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each document's shingle set at fragment boundaries."""
    for batch in iter_chunks(batches):
        sets = similarity.sets(Texts.of(batch["text"]))
        doc_idx = owners(sets.counts)
        fragment = (sets.values >> 32) * NUM_FRAGMENTS >> 32
        starts = np.flatnonzero(run_start_mask(doc_idx, fragment))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx[starts]),
                "fragment": fragment[starts].astype(np.int32),
                "segment": to_list_array(
                    np.append(starts, len(doc_idx)), sets.values.view(np.int64)
                ),
            }
        )


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return pairs whose total ``overlap`` meets the threshold. Any ``b`` may be a hot key."""
    with_a = splittable_join(pairs, segments.toDF("a", "fragment", "segment_a"), ["a"])
    segment_pairs = splittable_join(
        with_a, segments.toDF("b", "fragment", "segment_b"), ["b", "fragment"]
    )
    partial_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
    overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    is_match = similarity.is_met(F.col("overlap"), F.col("size_a"), F.col("size_b"))
    return overlaps.where(is_match)


def _prefix_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``key``. ``rest`` counts n-grams from that key onward."""
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "key"))
    n_remaining = F.col("n_shared") - F.col("place")
    return exploded.withColumn("rest", n_remaining).drop("prefix", "n_shared", "place")


def _pairs_with_leaders(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each posting with its key's leader: the document with the fewest rarer n-grams."""
    postings = _prefix_postings(prefixes)
    rank = F.struct(
        (F.col("size") - F.col("rest")).alias("rarer"), "doc_id", "size", "rest"
    )
    leaders = postings.groupBy("key").agg(F.min(rank).alias("leader"))
    joined = splittable_join(postings, leaders, ["key"])
    return _apply_positional_filter(
        joined.select(
            F.struct("doc_id", "size", "rest").alias("a"), F.col("leader").alias("b")
        ),
        similarity,
    )


def _apply_positional_filter(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return distinct pairs that could match if their join key is their first shared n-gram."""
    max_overlap = F.least("a.rest", "b.rest")
    filtered = candidates.where(
        (F.col("a.doc_id") != F.col("b.doc_id"))
        & similarity.is_met(max_overlap, F.col("a.size"), F.col("b.size"))
    )
    pairs = filtered.select("a.doc_id", "b.doc_id", "a.size", "b.size")
    return pairs.toDF("a", "b", "size_a", "size_b").distinct()


def _is_in_index_prefix(similarity: Similarity) -> Column:
    """Return whether a key can be the first one shared with a match of equal or larger size."""
    return similarity.is_met(F.col("rest"), F.col("size"), F.col("size"))


def _cross_group_postings(
    prefixes: DataFrame, roots: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return postings for prefix keys that span multiple groups, each with its ``group``."""
    grouped = prefixes.join(roots.toDF("doc_id", "group"), "doc_id", "left")
    postings = _prefix_postings(
        grouped.withColumn("group", F.coalesce("group", "doc_id"))
    )
    return _filter_cross_group_keys(
        postings.withColumn("early", _is_in_index_prefix(similarity))
    )


def _filter_cross_group_keys(holders: DataFrame) -> DataFrame:
    """Keep multi-group keys. Add the ``largest`` group and the count outside it (``rivals``)."""
    group_stats = holders.groupBy("key", "group").agg(
        F.count("*").alias("holders"), F.max("early").alias("early")
    )
    key_stats = group_stats.groupBy("key").agg(
        ((F.count("*") > 1) & F.max("early")).alias("contested"),
        F.max(F.struct("holders", "group"))["group"].alias("largest"),
        F.ceil(F.sum("holders") / TILE_DOCUMENTS).alias("tiles"),
        (F.sum("holders") - F.max("holders")).alias("rivals"),
    )
    return splittable_join(
        holders, key_stats.where("contested").drop("contested"), ["key"]
    )


def _rekey_hot_keys(
    holders: DataFrame, corpus: Corpus, similarity: Similarity, work: Workspace
) -> DataFrame:
    """Replace hot keys with segment hashes where that produces fewer candidate pairs.

    ``crowd`` identifies a cluster connected by hot keys, so any match that depends on such a key
    lies within one cluster. Rekeying is skipped for thresholds below 50 percent, where a set would
    have more segments than n-grams.
    """
    is_hot_key = F.col("rivals") > TILE_DOCUMENTS
    hot_postings = holders.where(is_hot_key)
    if similarity.percent < 50 or hot_postings.isEmpty():
        return holders
    clusters = link_components(
        work.stage(hot_postings.select("group", "largest").distinct())
    )
    hot_postings = splittable_join(
        hot_postings, clusters.toDF("group", "crowd"), ["group"], "left"
    )
    hot_postings = work.stage(
        hot_postings.withColumn("crowd", F.coalesce("crowd", "group"))
    )

    members = work.stage(
        hot_postings.select("doc_id", "size", "group", "crowd").distinct()
    )
    schema = "doc_id bigint, key bigint, early boolean, spare bigint"
    signatures = corpus.texts_of(members).mapInArrow(
        partial(_segment_keys, similarity), schema
    )
    rekey_columns = {"key": F.xxhash64("crowd", "key"), "rest": F.col("size")}
    rekeyed = work.stage(signatures.join(members, "doc_id").withColumns(rekey_columns))
    cost_window = Window.partitionBy("doc_id", "early").orderBy(F.desc("rivals"), "key")
    is_probe_key = F.col("early") & (F.row_number().over(cost_window) > F.col("spare"))
    rekeyed = work.stage(
        _filter_cross_group_keys(rekeyed)
        .withColumn("early", is_probe_key)
        .drop("spare")
    )

    cost_deltas = hot_postings.select("crowd", "early", "rivals")
    cost_deltas = cost_deltas.union(
        rekeyed.select("crowd", "early", -F.col("rivals"))
    ).where("early")
    gains = cost_deltas.groupBy("crowd").agg(F.sum("rivals").alias("gain"))
    rekey_filter = IdFilter.of(work.stage(gains.where("gain > 0")), "crowd")
    selected = rekey_filter.rows_of(rekeyed, "crowd").unionByName(
        rekey_filter.rows_without(hot_postings, "crowd")
    )
    return holders.where(~is_hot_key).unionByName(selected.drop("crowd"))


def _segment_keys(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each set's segments at the partition levels for its own size and any smaller match.

    Keys at the set's own level are flagged ``early``. That level has more fragments than the set
    can have differences from a larger match. ``spare`` counts the surplus fragments, which allow
    the most frequent segments to be skipped when probing.
    """

    def get_max_differences(sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - similarity.percent) // similarity.percent

    def get_level(sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            FINE_FRAGMENT_COUNTS, get_max_differences(sizes), "right"
        )

    for batch in iter_chunks(batches):
        sets = similarity.sets(Texts.of(batch["text"]))
        max_level = get_level(sets.counts)
        min_level = get_level(-(-sets.counts * similarity.percent // 100))
        for step in range((max_level - min_level).max() + 1):
            docs = np.flatnonzero(max_level - step >= min_level)
            n_fragments = FINE_FRAGMENT_COUNTS[max_level[docs] - step]
            doc_idx = owners(sets.counts[docs])
            values = sets.values[ranges(sets.offsets[docs], sets.counts[docs])]
            fragment = (
                (values >> 32) * n_fragments[doc_idx].view(np.uint64) >> 32
            ).view(np.int64)
            fragment_ids = np.repeat(n_fragments, n_fragments) << 32 | ranges(
                0, n_fragments
            )
            keys = mix64(fragment_ids.view(np.uint64))
            np.add.at(keys, lengths_to_offsets(n_fragments)[doc_idx] + fragment, values)
            columns = {
                "doc_id": batch["doc_id"].take(np.repeat(docs, n_fragments)),
                "key": keys.view(np.int64),
                "early": np.full(len(keys), not step),
                "spare": np.repeat(
                    n_fragments - get_max_differences(sets.counts[docs]) - 1,
                    n_fragments,
                ),
            }
            yield pa.record_batch(columns)


def _with_sketches(
    holders: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    schema = "doc_id bigint, sketch array<bigint>"
    return holders.join(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema), "doc_id"
    )


def _compute_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a bitmap per set holding the parity of its n-gram count in each hash range.

    The Hamming distance between two sketches is a lower bound on the number of differing n-grams.
    """
    n_words = SKETCH_BITS // 64
    for batch in iter_chunks(batches):
        sets = similarity.sets(Texts.of(batch["text"]))
        bit = (sets.values >> 32) * SKETCH_BITS >> 32
        sketches = np.zeros((len(batch), n_words), np.uint64)
        np.bitwise_xor.at(sketches, (owners(sets.counts), bit >> 6), 1 << (bit & 63))
        column = to_list_array(
            n_words * np.arange(len(batch) + 1), sketches.ravel().view(np.int64)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "sketch": column})


def _pairs_across_groups(holders: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidates by joining ``early`` postings to larger documents in their key's tiles.

    Each key's largest group has dedicated tiles, which members of that group do not probe.
    """
    posting = F.struct("doc_id", "size", "rest", "group", "sketch")
    n_tiles = F.col("tiles")
    in_largest = (F.col("group") == F.col("largest")).cast("int")
    probe_tile = F.explode(F.sequence(F.lit(0), (2 - in_largest) * n_tiles - 1)).alias(
        "tile"
    )
    probe_side = holders.where("early").select("key", probe_tile, posting.alias("a"))
    index_tile = F.pmod(F.xxhash64("doc_id"), n_tiles) + in_largest * n_tiles
    index_side = holders.select("key", index_tile.alias("tile"), posting.alias("b"))
    is_ordered_cross_group = F.expr(
        "a.group != b.group AND (a.size, a.doc_id) < (b.size, b.doc_id)"
    )
    hamming_distances = [
        F.bit_count(F.col("a.sketch")[word].bitwiseXOR(F.col("b.sketch")[word]))
        for word in range(SKETCH_BITS // 64)
    ]
    size_a, size_b = F.col("a.size"), F.col("b.size")
    max_overlap = F.shiftright(size_a + size_b - sum(hamming_distances), 1)
    # Small tiles produce large join output, so Spark must not coalesce partitions by input size.
    n_partitions = int(holders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = probe_side.repartition(n_partitions, "key", "tile").join(
        index_side, ["key", "tile"]
    )
    return _apply_positional_filter(
        candidates.where(
            is_ordered_cross_group & similarity.is_met(max_overlap, size_a, size_b)
        ),
        similarity,
    )


def _assign_components(
    sizes: DataFrame, roots: DataFrame, copies: DataFrame
) -> DataFrame:
    copies = splittable_join(copies.toDF("doc_id", "node"), roots, ["node"], "left")
    assignments = roots.union(copies.select("doc_id", F.coalesce("root", "node")))
    component = F.coalesce(F.when(F.col("size") > 0, F.col("root")), "doc_id")
    return sizes.join(assignments.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")
    )
