"""Exact top-k search by inner product with MaxScore pruning.

A vector's components are the terms of a document, its dimensions the posting
lists.  Rows are dealt into blocks; a task scores one block of queries against one
block of rows.  Within a block each term has a bound on what it can add to a
query's score.  The terms with the smallest bounds, which together can't lift a row
into the top k, are non-essential: they are looked up only for rows that the
essential terms leave in reach of the k-th best score.  The best k of all blocks are
merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one task.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 512
#: Rows that are scored before the threshold is raised again.
STEP = 2048


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns of a matrix, one row for each dimension; short ones end in zeros."""
    rows = column.combine_chunks()
    rows = rows if isinstance(rows, pa.Array) else pa.concat_arrays(rows.chunks)
    flat, n = rows.flatten().to_numpy(zero_copy_only=False), rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(n), width), dtype=np.int64)
    out[np.arange(width) < n[:, None]] = flat
    return np.ascontiguousarray(out.T)


def _width(column: pa.ChunkedArray) -> int:
    return max((int(chunk.value_lengths().to_numpy(zero_copy_only=False).max(initial=0)) for chunk in column.chunks), default=0)


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best columns of ``postings``, by score, then smaller id.

    Columns with the id ``own`` are left out.
    """
    low, high = postings.min(axis=1) * query, postings.max(axis=1) * query
    floor, bound = np.minimum(low, high), np.abs(high - low)
    by_bound = np.argsort(bound, kind="stable")
    reach = np.cumsum(bound[by_bound])  # what the terms up to this one can add together
    best, scores, threshold = np.zeros(0, np.int64), np.zeros(0, query.dtype), None
    for first in range(0, len(ids), STEP):
        block = postings[:, first : first + STEP]
        spare = 0 if threshold is None else int(np.searchsorted(reach + floor.sum(), threshold, side="left"))
        optional = by_bound[:spare]
        essential = query.copy()
        essential[optional] = 0
        partial = essential @ block + floor[optional].sum()
        rows = np.flatnonzero(ids[first : first + STEP] != own)
        for place in range(spare - 1, -1, -1):
            rows = rows[partial[rows] + reach[place] >= threshold]
            if not len(rows):
                break
            term = by_bound[place]
            partial[rows] += query[term] * block[term, rows] - floor[term]
        if threshold is not None:
            rows = rows[partial[rows] >= threshold]
        best, scores = np.concatenate([best, rows + first]), np.concatenate([scores, partial[rows]])
        order = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[order], scores[order]
        threshold = scores[-1] if len(best) == k else None
    return best, scores


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not len(queries) or not len(rows):
            return schema.empty_table()
        width = max(_width(queries["vector"]), _width(rows["vector"]))
        wanted, postings = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
        # Floats hold every integer up to 2**53 and are multiplied faster.
        largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(postings).max(initial=0)) * max(width, 1) * 4
        kind = np.float64 if largest < 2**53 else np.int64
        wanted, postings = wanted.astype(kind), postings.astype(kind)
        asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for place, own in enumerate(asked.tolist()):
            best, scores = best_in_block(wanted[:, place].copy(), own, ids, postings, k)
            out.append((np.full(len(best), own), ids[best], scores.astype(np.int64)))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], schema=schema)

    return search


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k rows with the largest inner product for each query.

    Both frames have ``id`` long and ``vector`` array<long>.  A query is compared with
    every row but those with its own id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller id.  Rows with a null id or vector take no
    part.  Vectors of unequal length are compared as if the shorter ended in zeros.  A
    repeated query is answered once; a repeated row counts as often as it is there.
    """
    asked = queries.where("id is not null and vector is not null").distinct()
    given = rows.where("id is not null and vector is not null")
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    row_blocks = max(1, -(-given.count() // BLOCK_ROWS))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        placed = frame.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    left = dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
    right = dealt(given, "row_block", row_blocks, "query_block", query_blocks)
    keys = ["query_block", "row_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``embedding`` as integers floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    values = F.transform(vectors["embedding"], lambda x: x.cast("double"))
    whole = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = vectors.select(vectors["vec_id"].alias("id"), values.alias("values"), whole.alias("whole")).where("whole")
    return valid.select("id", F.transform("values", lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Search all vectors for the k nearest of every vector whose id is divisible by ``every``."""
    rows = quantised(vectors)
    return top_k(rows.where(F.col("id") % every == 0), rows, k)
