"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two columns of node ids; order, repeats and loops don't matter and
    rows with a null are ignored.  Returns ``node`` and ``component``, one row for
    every node that has a link to another one.

    Each pass hangs every node's larger neighbours on its smallest neighbour, then
    every node and its smaller neighbours on the smallest of them.  Neighbours are
    reduced with ``min`` before they are joined, so a node with very many links is
    never gathered in one place.  The pairs end as stars around the smallest nodes
    after a number of passes that grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a.isNotNull() & b.isNotNull()).alias("whole"))
    pairs = written(pairs.where("whole and high != low").select("high", "low").distinct(), "links")
    before = _state(pairs)
    while before[0]:
        pairs = written(_small_stars(_large_stars(pairs)), "links")
        now = _state(pairs)
        if now == before:
            break
        before = now
    nodes = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(pairs.select("low", "low").distinct())


def _state(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("high", "low")), F.lit(0))).first()
    return row[0], row[1]


def _large_stars(pairs: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour or itself."""
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    hung = both.join(least, "node").where("other > node")
    return hung.select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct()


def _small_stars(pairs: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    hung = pairs.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return hung.union(least).distinct()
