"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing.

1. Compute a 128-bit digest for each prefix of each conversation.
2. Assign each distinct digest a representative: the longest conversation with that prefix. A node's
   tokens count as saved for every other conversation, and a node is a leaf if and only if its
   representative ends there. This makes every statistic a sum over conversations.
3. Hash-partition conversations into shards, so a common prefix is spread over all of them. Each
   shard maps its digests to the slots of a minimal perfect hash, scatters its counts into flat
   arrays, and propagates them bottom-up through an array of parent slots.
4. Sum the per-shard statistics by digest.

Very long conversations are sharded by depth range, and each range carries the totals of later turns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace, stage, workspace
from orderloom.functions.text import or_empty
from orderloom.llm.arrays import run_start_mask
from orderloom.llm.mixing import word_count
from orderloom.llm.perfect_hash import PerfectHash
from orderloom.operators.joins import IdFilter, hash_salt, salted_join
from orderloom.operators.sequences import SlicedWindow

# Target prefixes per shard, and how many consecutive prefixes of a conversation stay together.
SHARD_PREFIXES = 250_000
DEPTH_RANGE_SIZE = 1024
# Conversation ids that differ only in this many low bits are collected by the same task.
ID_BLOCK_BITS = 16

_NODE = ["node_high", "node_low"]
_PARENT = ["parent_high", "parent_low"]
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SHARD_COLUMNS = [*_NODE, *_PARENT, "depth", "n_tokens", "conv_id", *_SUM_COLUMNS]
_COLLISION_MESSAGE = "two different prefixes share a digest; use another seed"


@dataclass(frozen=True)
class Trie:
    """A trie as two materialized tables. ``ends`` maps each ``conv_id`` to its terminal ``node``.

    ``nodes`` has one row per ``node`` with its ``parent``, its ``depth``, the ``n_tokens`` of its
    last turn, the smallest ``conv_id`` passing through it and through its parent, its conversation
    count ``n_convs`` and ``n_children``. Over its subtree, itself included, ``n_leaves`` counts the
    leaves and ``saved_tokens`` sums ``n_tokens * (n_convs - 1)``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, seed: int = 0
) -> Trie:
    """Build the trie from a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    The root, at depth 0, has no text and no parent. Tokens are words split on ASCII whitespace.
    ``conversations`` may list additional ids, which have no turns and end at the root.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties
    broken by role and text; duplicate rows are separate turns. Rows with a null id are dropped and
    other columns are ignored. Texts and conversations are never truncated. With no conversations,
    the trie has no nodes. On a digest collision, the job fails rather than merging the prefixes.
    """
    with workspace(turns.sparkSession) as work:
        prefixes = work.stage(
            _build_prefixes(_hash_turns(turns, work), conversations, seed)
        )
        nodes = work.stage(_merge_node_stats(_compute_shard_stats(prefixes)))
        ends = prefixes.where("depth = length").select(
            "conv_id", _name(_NODE).alias("node")
        )
        return Trie(stage(_with_parent_member(nodes)), stage(ends))


def summarize_trie(trie: Trie) -> DataFrame:
    """Return each node's statistics and the SHA-256 of the sorted, comma-joined ids that end there.

    Ids are joined in bounded blocks and hashed incrementally, so no full list is held in memory.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    block = F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")
    id_blocks = trie.ends.groupBy("node", block).agg(ids.alias("ids"))
    ordered = id_blocks.repartition("node").sortWithinPartitions("node", "block")
    digests = ordered.mapInArrow(_hash_id_lists, "node string, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _hash_turns(turns: DataFrame, work: Workspace) -> DataFrame:
    """Hash each turn, retaining role and text only for conversations that may need a tie-break."""
    valid_turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        *("turn", or_empty("role").alias("role"), or_empty("text").alias("text")),
    )
    ties = (
        valid_turns.groupBy("conv_id", "turn")
        .count()
        .where("count > 1")
        .select("conv_id")
        .distinct()
    )
    is_tied = IdFilter.of(work.stage(ties), "conv_id").may_hold("conv_id")
    content = F.concat_ws(":", F.octet_length("role"), "role", "text")
    hashed_turns = valid_turns.select(
        *(
            "conv_id",
            "turn",
            F.when(is_tied, F.struct("role", "text")).alias("tie_break"),
        ),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        word_count("text").cast("bigint").alias("n_tokens"),
    )
    return work.stage(hashed_turns)


def _build_prefixes(
    hashed_turns: DataFrame, conversations: DataFrame | None, seed: int
) -> DataFrame:
    """Return a row per conversation and depth from 0, with its ``length`` and ``tokens_left``.

    A prefix's digest is the XOR of its turns' digests, each hashed with its depth. Unlike a hash
    chain, this can be computed in parallel over the slices of a long conversation.
    """
    token_counts = hashed_turns.select("conv_id", "n_tokens")
    if conversations is not None:
        conv_ids = conversations.select(F.col("conv_id").cast("bigint")).dropna()
        token_counts = token_counts.unionByName(conv_ids, allowMissingColumns=True)
    roots = token_counts.groupBy("conv_id").agg(
        F.count("n_tokens").alias("length"), F.sum("n_tokens").alias("tokens_left")
    )
    deltas = hashed_turns.withColumns(
        {"is_turn": F.lit(True), "tokens_left": -F.col("n_tokens")}
    )
    rows = roots.unionByName(deltas, allowMissingColumns=True)
    rows = rows.fillna(0, ["length", "n_tokens", "tokens_left"])

    window = SlicedWindow(["conv_id"], ["is_turn", "turn", "tie_break"])
    numbered = window.with_number(window.split(rows), "number")
    halves = {
        half: F.xxhash64(F.lit(seed), "number", F.substring("digest", start, 16))
        for half, start in (("high", 1), ("low", 17))
    }
    running = window.with_running(
        numbered.withColumns(halves),
        **{f"node_{half}": (F.bit_xor, half) for half in halves},
        **{name: (F.sum, name) for name in ("length", "tokens_left")},
    )
    return running.select(
        *(
            "conv_id",
            (F.col("number") - 1).alias("depth"),
            "length",
            "n_tokens",
            "tokens_left",
        ),
        *_NODE,
        *[F.expr(f"node_{half} ^ {half} AS parent_{half}") for half in halves],
    )


def _representative_nodes(prefixes: DataFrame) -> DataFrame:
    """Count the nodes that each conversation represents, and sum their tokens.

    A node's representative is its longest conversation, so these are a conversation's last nodes.
    """
    representative = F.max(F.struct("length", "conv_id", "n_tokens")).alias("claimant")
    nodes = prefixes.groupBy(*_NODE).agg(representative).select("claimant.*")
    return nodes.groupBy("conv_id").agg(
        F.count("*").alias("own_nodes"), F.sum("n_tokens").alias("own_tokens")
    )


def _compute_shard_stats(prefixes: DataFrame) -> DataFrame:
    depth_range = F.floor(F.col("depth") / DEPTH_RANGE_SIZE)
    n_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, prefixes.count() // SHARD_PREFIXES + 1)
    rows = salted_join(
        prefixes,
        _representative_nodes(prefixes),
        ["conv_id"],
        hash_salt(depth_range),
        "left",
    )
    sharded = rows.fillna(0).withColumn(
        "shard", F.pmod(F.xxhash64("conv_id", depth_range), n_shards)
    )
    schema = ", ".join(f"{name} bigint" for name in _SHARD_COLUMNS)
    return sharded.groupBy("shard").applyInArrow(_aggregate_shard_nodes, schema)


def _aggregate_shard_nodes(shard: pa.Table) -> pa.Table:
    """Compute partial statistics for each node that a shard's conversations pass through."""
    rows = {name: shard[name].to_numpy() for name in shard.column_names}
    digests = np.stack([rows[name] for name in _NODE])
    table = PerfectHash(digests)
    slot = table.slots(digests)
    nodes = dict(zip(_NODE, table.keys, strict=True))
    for name in (*_PARENT, "depth", "n_tokens"):
        nodes[name] = np.empty(len(table), np.int64)
        nodes[name][slot] = rows[name]
        if not np.array_equal(nodes[name][slot], rows[name]):
            raise RuntimeError(_COLLISION_MESSAGE)

    turns_left = rows["length"] - rows["depth"]
    is_last = (turns_left == 0) | (
        rows["depth"] % DEPTH_RANGE_SIZE == DEPTH_RANGE_SIZE - 1
    )
    suffix_savings = is_last * np.maximum(rows["tokens_left"] - rows["own_tokens"], 0)
    counts = {
        "n_convs": is_last,
        "n_children": (turns_left > 0) & (turns_left <= rows["own_nodes"]),
        "n_leaves": is_last & (rows["own_nodes"] > 0),
        "saved_tokens": (turns_left >= rows["own_nodes"]) * rows["n_tokens"]
        + suffix_savings,
    }
    for name, values in counts.items():
        nodes[name] = np.zeros(len(table), np.int64)
        np.add.at(nodes[name], slot, values.astype(np.int64))
    nodes["conv_id"] = np.full(len(table), np.iinfo(np.int64).max)
    np.minimum.at(nodes["conv_id"], slot[is_last], rows["conv_id"][is_last])

    parent = table.slots(np.stack([nodes[name] for name in _PARENT]))
    for level in _group_by_depth_desc(nodes["depth"] % DEPTH_RANGE_SIZE):
        np.minimum.at(nodes["conv_id"], parent[level], nodes["conv_id"][level])
        for name in ("n_convs", "n_leaves", "saved_tokens"):
            np.add.at(nodes[name], parent[level], nodes[name][level])
    return pa.table({name: nodes[name] for name in _SHARD_COLUMNS})


def _group_by_depth_desc(depth: np.ndarray) -> list[np.ndarray]:
    """Group slots by depth, deepest first, excluding depth 0."""
    order = np.argsort(-depth)[: np.count_nonzero(depth)]
    return np.split(order, np.flatnonzero(run_start_mask(depth[order]))[1:])


def _merge_node_stats(shard_stats: DataFrame) -> DataFrame:
    """Merge per-shard statistics by node, failing on a digest collision.

    Equal digests with equal parents have equal last turns, so comparing parents verifies a node.
    """
    attributes = [*_PARENT, "depth", "n_tokens"]
    is_consistent = F.expr(
        " AND ".join(f"min({name}) = max({name})" for name in attributes)
    )
    nodes = shard_stats.groupBy(*_NODE).agg(
        *[F.min(name).alias(name) for name in (*attributes, "conv_id")],
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        is_consistent.alias("agree"),
    )
    return nodes.select(
        F.when(F.col("agree"), _name(_NODE))
        .otherwise(F.raise_error(_COLLISION_MESSAGE))
        .alias("node"),
        F.when(F.col("depth") > 0, _name(_PARENT)).alias("parent"),
        *("depth", "n_tokens", "conv_id", *_SUM_COLUMNS),
    )


def _with_parent_member(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the smallest conversation id of each node's parent.

    A parent with one conversation has the same id as its child, so only shared parents are joined.
    """
    shared = nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    joined = salted_join(nodes, shared, ["parent"], hash_salt("node"), "left")
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return joined.select(*nodes.columns, parent_conv_id.alias("parent_conv_id"))


def _name(halves: list[str]) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in halves]))


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_blocks(blocks: Iterator[dict]) -> str:
        hasher = sha256()
        for i, block in enumerate(blocks):
            hasher.update(b"," * bool(i) + block["ids"].encode())
        return hasher.hexdigest()

    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()), lambda r: r["node"]
    )
    rows = (
        {"node": node, "ends_sha256": hash_blocks(blocks)} for node, blocks in groups
    )
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows)
