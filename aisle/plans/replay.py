"""Replaying loads: per-category targets, the catalogue's current state and the
product price history.

Records are staged once (partitioned by feed and run) in shared storage, so a
sequence of loads reads only the slice each load needs and bodies are parsed
once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.operators.history import (
    catalog_records, current_state, merge_price_history, price_history_batch,
    price_history_view, run_times,
)
from aisle.sinks.tables import load_per_category, read_partitioned

log = logging.getLogger(__name__)

TARGET_SCHEMA = T.StructType([
    T.StructField("source_run_id", T.LongType()),
    T.StructField("category_pos", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("bundle_pos", T.IntegerType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("feed", T.StringType()),
    T.StructField("slug", T.StringType()),
])
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]


def stage_records(pages: DataFrame, path: str) -> DataFrame:
    """Write every run's catalogue records once, partitioned by (feed, run_id)."""
    recs = catalog_records(pages).select(
        F.col("run_id").alias("source_run_id"), "category_pos", "page", "bundle_pos", "record_pos",
        "product_id", "name", "price", "feed", "slug", F.col("run_id"),
    )
    recs.write.mode("overwrite").partitionBy("feed", "run_id").parquet(path)
    schema = T.StructType(TARGET_SCHEMA.fields[:-2] + [
        T.StructField("slug", T.StringType()), T.StructField("feed", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ])
    return read_partitioned(pages.sparkSession, path, schema)


def load_latest(pages: DataFrame, target: str) -> DataFrame:
    """Load every run of both feeds into per-(feed, slug) targets, in time order.

    A target ends with the records of the last run that has any for its slug, so
    those runs are found first and each target is written once.
    """
    found = catalog_records(pages).withColumn("source_run_id", F.col("run_id"))
    order = F.struct("run_time", "run_id")
    last = found.select("feed", "slug", "run_id").distinct().join(run_times(pages), ["feed", "run_id"]).groupBy(
        "feed", "slug").agg(F.max_by("run_id", order).alias("run_id"))
    batch = found.join(last, ["feed", "slug", "run_id"], "left_semi").select(*TARGET_COLUMNS)
    load_per_category(batch.repartition("feed", "slug", "page"), target)
    return read_partitioned(pages.sparkSession, target, TARGET_SCHEMA)


def replay_loads(staged: DataFrame, loads: list[tuple[str, int]], target: str) -> DataFrame:
    """Apply loads in order: each replaces the targets of the slugs it has
    records for; the rest keep their rows.  Returns the targets afterwards."""
    spark = staged.sparkSession
    for feed, run_id in loads:
        batch = staged.where((F.col("feed") == feed) & (F.col("run_id") == run_id)).select(*TARGET_COLUMNS)
        load_per_category(batch, target)
        log.info("loaded run %s of feed %s", run_id, feed)
    return read_partitioned(spark, target, TARGET_SCHEMA)


def write_current_state(pages: DataFrame, run_log: DataFrame, target: str) -> DataFrame:
    """Write what per-category tables hold after replaying completed runs in
    time order, in one pass: each (feed, slug) partition receives the records
    of the latest loaded run having any there; other partitions stay."""
    state = current_state(pages, run_log).select(*TARGET_COLUMNS)
    load_per_category(state.repartition("feed", "slug", "page"), target)
    return read_partitioned(pages.sparkSession, target, TARGET_SCHEMA)


HISTORY_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("last_run_id", T.LongType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("run_ids", T.ArrayType(T.LongType())),
])


VERSION_SCHEMA = "number bigint, folder string"


def _stored_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the newest finished history; 0 and None before the first."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    newest = versions.orderBy(F.desc("number")).first()
    return (newest["number"], newest["folder"]) if newest else (0, None)


def merge_stored_table(spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Replace the table stored in ``root`` by ``merge(table)`` and return the new one; the first call merges with None.

    A merge writes a folder of its own and lists it in ``versions`` when it is complete, so
    one that stops half-way changes nothing.  One writer at a time is assumed.
    """
    number, folder = _stored_version(spark, root)
    stored = spark.read.schema(schema).parquet(f"{root}/{folder}") if folder else None
    new = f"history-{uuid.uuid4().hex}"
    merge(stored).select(*schema.names).write.parquet(f"{root}/{new}")
    spark.createDataFrame([(number + 1, new)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return spark.read.schema(schema).parquet(f"{root}/{new}")


def merge_history_table(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of per-run prices into the history stored in ``root`` and return the new history."""
    return merge_stored_table(spark, root, HISTORY_SCHEMA, lambda history: merge_price_history(history, batch))


def price_history(pages: DataFrame, run_log: DataFrame, root: str) -> DataFrame:
    """Merge the completed runs of ``pages`` into the history stored in ``root`` and return it.

    Merging a run again changes nothing, and runs may be merged one by one or together.
    """
    return price_history_view(merge_history_table(pages.sparkSession, root, price_history_batch(pages, run_log)))
