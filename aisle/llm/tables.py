"""Written intermediate tables and a bounded test for membership."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aisle.sinks.storage import work_folder

#: log2 of the bits in a membership table: 2**22 bits are 65,536 rows of 64 bits.
MEMBERSHIP_BITS = 22


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs one read and no recomputation,
    and gives Spark the table's real size for its choice of joins.
    """
    spark = frame.sparkSession
    path = work_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def bounded_sample(frame: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows: those whose ``key`` hashes lowest.

    The keys are chosen first, so texts of rows outside the sample never move.  The
    chosen keys are at most ``limit`` and may be broadcast.
    """
    hashed = frame.where(frame[key].isNotNull()).select(frame[key].alias("chosen"))
    chosen = hashed.orderBy(F.xxhash64("chosen"), "chosen").limit(limit).distinct()
    return frame.join(F.broadcast(chosen), frame[key] == F.col("chosen"), "left_semi").limit(limit)


def with_results(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], results: str) -> DataFrame:
    """Put a function's results beside all columns of the rows that it read, without a join.

    ``function`` gets batches of ``doc_id`` and ``text`` and yields one row for each, in order.
    Returns ``row`` (a struct of the input's columns, so no name can clash) and the columns
    ``results``.
    """
    packed = frame.select(F.struct(*[frame[f"`{c}`"] for c in frame.columns]).alias("row"))
    wanted = StructType.fromDDL(results)
    own = [frame.columns.index(c) for c in ("doc_id", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                columns = batch.column(0).flatten()
                found = pa.Table.from_batches(function(iter([pa.RecordBatch.from_arrays([columns[k] for k in own], ["doc_id", "text"])])))
                extra = [pa.concat_arrays(found[name].chunks) for name in wanted.names]
                yield pa.RecordBatch.from_arrays([batch.column(0), *extra], ["row", *wanted.names])

    return packed.mapInArrow(run, StructType([packed.schema["row"], *wanted.fields]))


def membership(hashes: DataFrame, bits: int = MEMBERSHIP_BITS) -> DataFrame:
    """A fixed-size bit table of the hashes in a one-column frame.

    It has at most ``2**(bits - 6)`` rows whatever the number of hashes, which is
    why it may be broadcast.  A hash that is in the frame is always found; others
    are found with a chance of about hashes / 2**bits, so callers check the rows
    that pass.  A fuller table lets more rows pass and never loses one.
    """
    value = F.col(hashes.columns[0])
    return hashes.groupBy(_word(value, bits).alias("member_word")).agg(F.bit_or(_bit(value)).alias("member_bits"))


def membership_place(value: Column, bits: int = MEMBERSHIP_BITS) -> tuple[Column, Column]:
    """Key of the membership row that a hash falls in, and its bit there."""
    return _word(value, bits), _bit(value)


def possible_members(frame: DataFrame, value: Column, table: DataFrame, bits: int = MEMBERSHIP_BITS) -> DataFrame:
    """Rows of ``frame`` whose 64-bit hash ``value`` may be in a membership table."""
    marked = frame.select(F.struct("*").alias("row"), value.alias("value"))
    found = marked.join(F.broadcast(table), _word(F.col("value"), bits) == F.col("member_word"))
    return found.where(F.col("member_bits").bitwiseAND(_bit(F.col("value"))) != 0).select("row.*")


def _word(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - (bits - 6))


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))
