"""Trie of conversation prefixes: how much of the corpus is shared openings.

A node is one distinct sequence of first turns.  Every prefix gets a digest that is
chained from turn to turn, so equal prefixes meet by their digest and no text moves with
them.  The nodes are dealt into shards that hold whole subtrees.  In a shard a minimal
perfect hash gives each digest its own slot in flat numpy arrays, and counts run from the
deepest nodes to the shallowest through an array of parent slots.

An opening that a third of all conversations share would make one shard too large.
Nodes with that much below them stay out of the shards: they are few, get what their
subtrees gathered and are summed up in the same way at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.tables import written

#: Nodes that a shard holds on average.
SHARD_NODES = 1 << 15
#: Most nodes that are kept out of the shards because too much hangs below them.
TOP_NODES = 1 << 20

_ROOT = bytes(16)
_NODE = "conv_id long, depth long, node binary, parent binary, n_chars long, below long"
_COUNTS = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long"
)


class SlotTable:
    """A slot for each of n distinct 128-bit digests, from 0 to n - 1 without gaps.

    Digests that are alone in their cell of a bit array get that cell; the others go on to
    the next, smaller array.  A cell's rank among all taken cells is the slot.  The table
    keeps the digests in slot order, so a digest that isn't in it is never mistaken for one.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = digests, 0
        while len(left):
            if len(self._levels) == 64:
                raise ValueError("digests repeat")
            cell = self._cell(left, len(self._levels), 2 * len(left))
            held = np.bincount(cell, minlength=2 * len(left))
            alone = held == 1
            self._levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[held[cell] > 1]
        self._digests = digests
        slots = self._slots(digests)
        self._digests = np.empty_like(digests)
        self._digests[slots] = digests

    @staticmethod
    def _cell(digests: np.ndarray, level: int, cells: int) -> np.ndarray:
        odd = np.uint64(2 * level + 1)
        mixed = (digests[:, 0] ^ (digests[:, 1] * odd)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(cells)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1, dtype=np.int64)
        open_ = np.arange(len(digests))
        for level, (alone, rank) in enumerate(self._levels):
            cell = self._cell(digests[open_], level, len(alone))
            hit = alone[cell]
            slots[open_[hit]] = rank[cell[hit]]
            open_ = open_[~hit]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest, or -1 where the table doesn't hold it."""
        slots = self._slots(digests)
        held = slots >= 0
        held[held] = (self._digests[slots[held]] == digests[held]).all(axis=1)
        return np.where(held, slots, -1)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) in order, as digests.

    Turns go by ``turn`` with nulls first, and by role and text where numbers repeat; repeated
    rows are turns of their own.  A null role or text is an empty one, and rows without a
    ``conv_id`` are left out.  Returns ``conv_id``, ``position`` (from 0), ``turn_digest`` of role
    and text, and ``n_chars``, the text's code points.
    """
    turns = conversations.where(conversations["conv_id"].isNotNull()).select(
        conversations["conv_id"].cast("long").alias("conv_id"),
        conversations["turn"].alias("turn"),
        F.coalesce(conversations["role"], F.lit("")).alias("role"),
        F.coalesce(conversations["text"], F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    whole = F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        F.unhex(F.md5(whole)).alias("turn_digest"),
        F.char_length("text").cast("long").alias("n_chars"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of ``turns``, as :func:`numbered_turns` returns them.

    ``conversations`` has one column with the ids of all conversations, those without turns
    included; by default only conversations with turns exist.  Positions need an order, not
    gaplessness.  Returns for each node ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (code points that later members repeat, over the subtree) and
    ``ends_sha256`` (digest of the ascending, comma-joined ids of members that end there).
    No conversations give no rows.
    """
    members = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    paths = written(_prefixes(turns, members), "prefixes")
    nodes = written(
        paths.groupBy("node", "parent", "depth", "n_chars").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(F.col("below") + 1).alias("weight")
        ),
        "prefix-nodes",
    )
    n, weight = nodes.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()
    # Weights add up to `weight`, so fewer than TOP_NODES nodes can weigh more than this.
    heavy = F.col("weight") > max(SHARD_NODES, weight // TOP_NODES + 1)
    top = nodes.where(heavy)

    # The heavy nodes of a conversation's path are its first ones; the next node roots a whole subtree.
    known = F.broadcast(top.select("node", F.col("conv_id").alias("top_conv")))
    marked = paths.select("conv_id", "depth", "node").join(known, "node", "left")
    subtrees = marked.groupBy("conv_id").agg(
        F.min_by("node", F.when(F.col("top_conv").isNull(), F.col("depth"))).alias("subtree"),
        F.max_by("top_conv", F.when(F.col("top_conv").isNotNull(), F.col("depth"))).alias("outer_conv"),
    )
    shard = F.pmod(F.xxhash64("subtree"), F.lit(n // SHARD_NODES + 1))
    none = [F.lit(0).cast("long").alias(c) for c in ("given_children", "given_leaves", "given_saved")]
    columns = ["node", "parent", "conv_id", "depth", "n_chars", "n_convs", "outer_conv"]
    lower = written(
        nodes.where(~heavy).join(subtrees, "conv_id").select(shard.alias("shard"), *columns, *none)
        .groupBy("shard").applyInArrow(_count_shard, _COUNTS),
        "prefix-counts",
    )
    given = lower.join(known.select(F.col("node").alias("parent")), "parent", "left_semi").groupBy("parent").agg(
        F.count("*").alias("given_children"), F.sum("n_leaves").alias("given_leaves"), F.sum("saved_tokens").alias("given_saved")
    )
    upper = (
        top.withColumn("outer_conv", F.lit(None).cast("long"))
        .join(given.withColumnRenamed("parent", "node"), "node", "left")
        .select(F.lit(0).alias("shard"), *columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("given_children", "given_leaves", "given_saved")])
        .groupBy("shard").applyInArrow(_count_shard, _COUNTS)
    )
    return lower.union(upper).join(_ends(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each prefix of each conversation, the empty one included."""
    start = members.select(
        "conv_id", F.lit(None).cast("long").alias("position"), F.lit(None).cast("binary").alias("turn_digest"), F.lit(0).cast("long").alias("n_chars")
    )
    rows = turns.select("conv_id", "position", "turn_digest", "n_chars").where("conv_id is not null").union(start)
    counted = rows.withColumn("rows", F.count("*").over(Window.partitionBy("conv_id")))
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("position").asc_nulls_first())
    return ordered.select("conv_id", "turn_digest", "n_chars", "rows").mapInArrow(_chain_digests, _NODE)


def _chain_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each prefix from the one before it; holds one digest, however long the conversation."""
    node, depth = _ROOT, 0
    for batch in batches:
        nodes, parents, depths = [], [], []
        for turn in batch.column(1).to_pylist():
            if turn is None:  # a conversation's first row is its empty prefix
                parent, node, depth = None, _ROOT, 0
            else:
                parent, node, depth = node, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
            nodes.append(node)
            parents.append(parent)
            depths.append(depth)
        below = batch.column(3).to_numpy() - 1 - np.array(depths, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
             batch.column(2), pa.array(below, pa.int64())],
            ["conv_id", "depth", "node", "parent", "n_chars", "below"],
        )


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as rows of two 64-bit numbers; the root's missing parent becomes one that no node has."""
    return np.frombuffer(b"".join(x or b"\xff" * 16 for x in column.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def _count_shard(table: pa.Table) -> pa.Table:
    """Children, leaves and saved text of all nodes of a shard."""
    own = _digests(table["node"])
    slots = SlotTable(own)
    place = slots.find(own)

    def scatter(values: np.ndarray) -> np.ndarray:
        out = np.empty_like(values)
        out[place] = values
        return out

    def column(name: str) -> np.ndarray:
        return scatter(table[name].fill_null(0).to_numpy())

    parent, depth, conv = scatter(slots.find(_digests(table["parent"]))), column("depth"), column("conv_id")
    children, leaves = column("given_children"), column("given_leaves")
    saved = column("given_saved") + (column("n_convs") - 1) * column("n_chars")
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[level] += children[level] == 0
        inner = level[parent[level] >= 0]
        np.add.at(children, parent[inner], 1)
        np.add.at(leaves, parent[inner], leaves[inner])
        np.add.at(saved, parent[inner], saved[inner])
    above = parent[place]
    parent_conv = pa.array(conv[above], mask=above < 0)
    return pa.table({
        "node": table["node"], "parent": table["parent"], "conv_id": table["conv_id"], "depth": table["depth"],
        "parent_conv_id": pa.compute.coalesce(parent_conv, table["outer_conv"].combine_chunks()),
        "n_convs": table["n_convs"], "n_children": children[place], "n_leaves": leaves[place], "saved_tokens": saved[place],
    })


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node.

    Ids are sorted and joined to text in many tasks.  A digest reads its text in order, so the
    pieces of one node pass through one task, which holds one piece at a time.
    """
    ends = paths.where("below = 0").select("node", "conv_id").repartitionByRange("node", "conv_id")
    pieces = ends.sortWithinPartitions("node", "conv_id").mapInArrow(_join_ids, "node binary, first long, ids string")
    ordered = pieces.repartition("node").sortWithinPartitions("node", "first")
    return ordered.mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined: dict[bytes, list[int]] = {}
        for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            joined.setdefault(node, []).append(conv)
        texts = [",".join(map(str, ids)) for ids in joined.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(joined), pa.binary()), pa.array([ids[0] for ids in joined.values()], pa.int64()), pa.array(texts, pa.string())],
            ["node", "first", "ids"],
        )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def result(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["node", "ends_sha256"]
        )

    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield result(done)
    if digest:
        yield result([(node, digest.hexdigest())])
