"""Reproducible shuffle of a corpus into equal shards.

Every row gets a global row number, a keyed permutation of ``0 .. n-1`` moves
that number to its place in the shuffled corpus, and the place gives shard and
slot by division.  The permutation is a Feistel network over the next even
power of two; a value that leaves the range is permuted again until it falls
inside (cycle walking).  Shard and slot of any row number can therefore be
computed without looking at other rows, and the same rows and seed give the
same shuffle on any cluster.

Rows are numbered without a global sort: they are counted in hash buckets, the
few bucket totals are summed up, and each bucket numbers its own rows.  Rows
that agree in every column are interchangeable, so they are counted before the
exchange and spread out again afterwards; a row repeated millions of times
weighs no more than any other until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets in which rows are numbered; their totals are one small table.
NUMBERING_BUCKETS = 4096
#: Copies of one row that are spread out together.
COPIES_PER_TASK_ROW = 1024
FEISTEL_ROUNDS = 4


def number_rows(rows: DataFrame, buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Number all rows from 0, the same way for the same rows in any order.

    Returns ``row`` (a struct of the input's columns) and ``row_number``.  Nulls
    compare as values.  An empty input gives no rows.  Columns must be of types
    that Spark can group by, so maps have to be turned into arrays first.
    """
    packed = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"))
    counted = (
        packed.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
        .groupBy("bucket", "row")
        .agg(F.count("*").alias("copies"))
    )
    totals = counted.groupBy("bucket").agg(F.sum("copies").alias("in_bucket"))
    # One row for each bucket, so this window and the broadcast are bounded by the number of buckets.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("bucket", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("bucket_start"))
    in_order = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("start", F.coalesce(F.sum("copies").over(in_order), F.lit(0)))
    spans = placed.join(F.broadcast(starts), "bucket").select(
        "row", (F.col("start") + F.col("bucket_start")).alias("start"), "copies"
    )
    chunk = F.lit(COPIES_PER_TASK_ROW)
    chunks = spans.select(
        "row", "start", "copies", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, chunk.cast("long"))).alias("skip")
    ).repartition(F.col("start") + F.col("skip"))
    last = F.least(F.col("copies"), F.col("skip") + chunk) - 1
    return chunks.select("row", F.explode(F.sequence(F.col("start") + F.col("skip"), F.col("start") + last)).alias("row_number"))


def _half_bits(n: int) -> int:
    """Bits of each Feistel half, so that both together cover 0 .. n-1."""
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _feistel(value: Column, half: int, seed: int, rounds: int) -> Column:
    mask = F.lit((1 << half) - 1)
    left, right = F.shiftright(value, half), value.bitwiseAND(mask)
    for k in range(rounds):
        left, right = right, left.bitwiseXOR(F.xxhash64(right, F.lit(seed), F.lit(k)).bitwiseAND(mask))
    return F.shiftleft(left, half).bitwiseOR(right)


def permute(frame: DataFrame, number: str, place: str, n: int, seed: int, rounds: int = FEISTEL_ROUNDS) -> DataFrame:
    """Add column ``place``: the keyed permutation of ``number`` within ``0 .. n-1``.

    The walk tries the network again while the value is outside the range.  The
    domain is under four times ``n``, so each try ends with a chance of over a
    quarter; ``aggregate`` runs it over a list of tries that stops costing anything
    once the value is inside.  A value still outside after the last try (chance
    below 1e-18 for each row) raises an error and is never misplaced.
    """
    half = _half_bits(n)
    tries = F.array_repeat(F.lit(0), 160)
    walked = F.aggregate(
        tries,
        _feistel(F.col(number), half, seed, rounds),
        lambda value, _: F.when(value < n, value).otherwise(_feistel(value, half, seed, rounds)),
    )
    return frame.withColumn("walked", walked).withColumn(
        place, F.when(F.col("walked") < n, F.col("walked")).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))
    ).drop("walked")


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards whose row counts differ by one at most.

    Returns ``row`` (a struct of the input's columns, so no name can clash),
    ``row_number``, ``shard`` and ``slot``; slots run from 0 without gaps in every
    shard.  With fewer rows than shards some shards stay empty.
    """
    n = rows.count()
    placed = permute(number_rows(rows), "row_number", "place", max(n, 1), seed)
    return placed.select(
        "row",
        "row_number",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"),
    )


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 20) -> DataFrame:
    """Shard, slot, size and checksum of every document.

    Only identifiers, sizes and checksums are exchanged, never texts.  ``size`` is
    the text's bytes in UTF-8 plus 1, so a null or an empty text has size 1; both
    have checksum 0.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    facts = documents.select(
        documents["doc_id"],
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return shard_rows(facts, shards, seed).select("row.*", "row_number", "shard", "slot")
