"""Merkle manifest of a dataset: one root digest, and a proof of every row against it.

Rows are the leaves of one tree for each language; eight nodes in a row make their parent,
and the languages' roots make the dataset's root in the same way.  A row's proof is the list
of nodes beside its path.  With it anyone can recompute the root from that row alone, so a
changed row shows without reading the rest.

The trees are cut into superblocks of four levels.  One pass reduces every superblock to its
top node; the tops are leaves of an outer tree that is treated the same way, until one node
is left.  Then the leaves and the outer nodes that their proofs need are cogrouped by
superblock, where the local levels are built again, proofs are completed and rows are folded
up to the root.  A task never holds more than one superblock, whatever the size of a tree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from aisle.llm.tables import written

FANOUT = 8
#: Leaves of a superblock: four levels of eight nodes each.
SUPERBLOCK = FANOUT**4

_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree long, size long, place long, digest string"
_PROOF = "top string, before array<string>, after array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of column values, each written as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def prove_rows(documents: DataFrame, found_text: str = "text", superblock: int = SUPERBLOCK) -> DataFrame:
    """Digests, proofs and a check of every row of ``documents``.

    The manifest covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns
    don't count.  ``found_text`` names the column with each text as it was found later, by
    default the text itself.  ``superblock`` is a power of eight and changes no digest.  Leaves go by ``doc_id`` within a language, nulls first.  Repeated
    rows are leaves of their own; rows that share an id are ordered by their digest.

    Returns ``doc_id``, ``leaf``, ``subroot`` (root of its language), ``root``, ``proof_sha256``
    (digest of all nodes in the proof), ``folded_root`` (recomputed from the row as found and its
    proof) and ``verified`` (whether that is the root).  An empty table gives no rows.
    """
    fields = {c: documents[c] for c in _FIELDS}
    digests = documents.select(
        fields["lang"].alias("lang"), fields["doc_id"].cast("long").alias("doc_id"), row_digest(*fields.values()).alias("digest"),
        row_digest(*(fields | {"text": documents[found_text]}).values()).alias("found"),
    )
    # Sorting by range samples its input first; the texts are read only once.
    leaves = written(_placed_leaves(written(digests, "row-digests")), "leaves")
    inner = _outer_proofs(_superblock_tops(leaves, superblock), superblock)
    roots = inner.where("place = 0").select("tree", "top").distinct()
    count = roots.count()
    forest = _outer_proofs(roots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("place"), F.col("top").alias("digest")),
        superblock)
    above = forest.select(F.col("place").alias("tree"), F.col("top").alias("root"), F.col("before").alias("b"), F.col("after").alias("a"))
    outer = inner.join(above, "tree").select(
        "tree", "place", F.col("top").alias("subroot"), "root", F.concat("before", "b").alias("before"), F.concat("after", "a").alias("after"))
    # pandas turns a column of integers with nulls into floats, so ids travel as text.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    proved = _cogroup(leaves, outer, superblock).applyInPandas(
        _prove_block(superblock), "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proved.withColumn("doc_id", F.col("doc_id").cast("long"))


def _placed_leaves(digests: DataFrame) -> DataFrame:
    """Number languages from 0, and the leaves of each from 0 in order of ``doc_id``.

    Rows are sorted by range, so no task gets a whole language.  Only the row counts of each
    language in each range are summed up on the way.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")]
    ranged = digests.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = written(ranged.withColumn("number", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("number", 33)
    counts = numbered.groupBy("lang", part.alias("part")).agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    earlier = Window.partitionBy("lang").orderBy("part")
    starts = counts.select(
        "lang", "part", "first", (F.sum("rows").over(earlier) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy("lang")).alias("size"))
    trees = counts.select("lang").distinct().select(
        "lang", (F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1).cast("long").alias("tree"))
    spans = starts.join(trees, starts["lang"].eqNullSafe(trees["lang"])).select(
        starts["lang"].alias("span_lang"), F.col("part").alias("span_part"), "first", "start", "size", "tree")
    same = numbered["lang"].eqNullSafe(spans["span_lang"]) & (part == spans["span_part"])
    return numbered.join(spans, same).select(
        "tree", "size", (F.col("number") - F.col("first") + F.col("start")).alias("place"), "digest", "found", "doc_id")


def _superblock_tops(nodes: DataFrame, superblock: int) -> DataFrame:
    """Top node of every superblock; a tree with several keeps them as leaves of its outer tree."""
    blocks = _with_block(nodes.select("tree", "size", "place", "digest"), superblock).groupBy("tree", "block")
    return written(blocks.applyInPandas(_reduce_block(superblock), _NODE), "superblocks")


def _outer_proofs(nodes: DataFrame, superblock: int) -> DataFrame:
    """Root of each tree over ``nodes`` and the proof of every node: ``tree``, ``place``, ``top``, ``before``, ``after``.

    ``before`` and ``after`` hold for each level the joined digests on both sides of the path.
    A pass leaves one node of 4,096, so even a trillion leaves take four passes.
    """
    if nodes.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", F.col("digest").alias("top"), none.alias("before"), none.alias("after"))
    outer = _outer_proofs(_superblock_tops(nodes, superblock), superblock)
    return written(_cogroup(nodes, outer, superblock).applyInPandas(_extend_block(superblock), f"tree long, place long, {_PROOF}"), "outer-proofs")


def _with_block(nodes: DataFrame, superblock: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / superblock).cast("long"))


def _cogroup(nodes: DataFrame, outer: DataFrame, superblock: int) -> PandasCogroupedOps:
    return _with_block(nodes, superblock).groupBy("tree", "block").cogroup(outer.groupBy("tree", "place"))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, superblock: int) -> list[list[str]]:
    """All levels of a superblock from the leaves up; ``size`` is the number of leaves in the whole tree."""
    levels, covered = [digests], 1
    while covered < min(size, superblock):
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
        covered *= FANOUT
    return levels


def _siblings(levels: list[list[str]]) -> Callable[[int], tuple[list[str], list[str]]]:
    """Joined digests before and after the path of a leaf, level by level."""
    beside = [
        [("".join(level[k - k % FANOUT : k]), "".join(level[k + 1 : k - k % FANOUT + FANOUT])) for k in range(len(level))]
        for level in levels[:-1]
    ]

    def of(leaf: int) -> tuple[list[str], list[str]]:
        pairs = [level[leaf // FANOUT**k] for k, level in enumerate(beside)]
        return [b for b, _ in pairs], [a for _, a in pairs]

    return of


def fold(digest: str, before: list[str], after: list[str]) -> str:
    """Root that a leaf's digest leads to with the nodes on both sides of its path."""
    for left, right in zip(before, after, strict=True):
        digest = _digest(left + digest + right)
    return digest


def _reduce_block(superblock: int):
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _levels(block.sort_values("place")["digest"].tolist(), size, superblock)[-1]
        return pd.DataFrame({
            "tree": block["tree"].iloc[:1], "size": -(-size // superblock), "place": block["place"].iloc[:1] // superblock, "digest": top})

    return reduce


def _extend_block(superblock: int):
    def extend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("place"), outer.iloc[0]
        of = _siblings(_levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), superblock))
        paths = [of(k) for k in range(len(nodes))]
        return pd.DataFrame({
            "tree": nodes["tree"], "place": nodes["place"], "top": above["top"],
            "before": [before + list(above["before"]) for before, _ in paths],
            "after": [after + list(above["after"]) for _, after in paths],
        })

    return extend


def _prove_block(superblock: int):
    def prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves, above = leaves.sort_values("place"), outer.iloc[0]
        of = _siblings(_levels(leaves["digest"].tolist(), int(leaves["size"].iloc[0]), superblock))
        outer_before, outer_after = list(above["before"]), list(above["after"])
        proofs, folded = [], []
        for k, found in enumerate(leaves["found"]):
            before, after = of(k)
            before, after = before + outer_before, after + outer_after
            proofs.append(_digest("".join(x for pair in zip(before, after, strict=True) for x in pair)))
            folded.append(fold(found, before, after))
        return pd.DataFrame({
            "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": proofs, "folded_root": folded, "verified": [x == above["root"] for x in folded],
        })

    return prove
