"""Landed page responses as a stream, kept as an up-to-date product table.

Each micro-batch only adds files.  Its records and its page facts (the counted
response of every page in it, empty pages too) go to folders named for that one
write.  The product table is chosen on read: of all writes that know a page, the
one with the highest (attempt, fetched_at, response_id) gives its records, so
arrival order does not matter and an empty later attempt clears a page.

Page facts are written last.  A batch that stopped half-way has none and counts
for nothing; the checkpoint runs it again under a new name.  A batch that ran
twice ranks equal to itself, and one of the two writes is chosen.  Rejected
responses go to a quarantine table, where such a batch may show twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.functions import json as J
from aisle.operators.listings import deny_filter
from aisle.operators.responses import PAGE_KEY, rejection_reason, validated_responses, with_validation
from aisle.streaming.runs import stream_path

PAGE_SCHEMA = T.StructType([
    T.StructField("category_pos", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("slug", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("write", T.StringType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("category_pos", T.IntegerType()),
    T.StructField("slug", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("bundle_pos", T.IntegerType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("write", T.StringType()),
])
#: Files that one batch reads at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 200
OUTPUT = ["feed", "run_id", "category_pos", "slug", "page", "bundle_pos", "record_pos", "product_id", "name", "price"]


def _project(rec: Column):
    is_w = F.col("feed") == "W"
    return [
        F.when(is_w, J.long_at(rec, "$.Stockcode")).otherwise(J.long_at(rec, "$.id")).alias("product_id"),
        F.when(is_w, J.string_at(rec, "$.Name")).otherwise(J.string_at(rec, "$.name")).alias("name"),
        F.when(is_w, J.double_at(rec, "$.InstorePrice")).otherwise(J.double_at(rec, "$.pricing.now")).alias("price"),
        F.when(is_w, F.lit(True)).otherwise(J.string_at(rec, "$._type") == "PRODUCT").alias("_is_product"),
    ]


def _products() -> Column:
    """Places and fields of the products in a validated response's ``records``."""
    def found(records: Column, bundle_pos: Column) -> Column:
        return F.transform(records, lambda rec, k: F.struct(
            bundle_pos.alias("bundle_pos"), k.alias("record_pos"), (~J.is_null(rec)).alias("_has_record"), *_project(rec)))

    bundles = F.transform("records", lambda bundle, k: found(J.array_at(bundle, "$.Products"), k))
    bundled = F.flatten(F.filter(bundles, lambda products: products.isNotNull()))
    records = F.when(F.col("feed") == "W", bundled).otherwise(found(F.col("records"), F.lit(None).cast("int")))
    return F.filter(records, lambda p: p["_has_record"] & p["_is_product"])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_batch(batch: DataFrame, root: str) -> None:
    """Add one batch of landed responses to the page, record and quarantine tables."""
    write = f"write={uuid.uuid4().hex}"
    # Each batch is parsed once.  The uses below share what they need of it, which is small beside the bodies.
    batch = with_validation(batch).select(
        "response_id", *PAGE_KEY, "slug", "attempt", "fetched_at", "status", "accepted",
        rejection_reason().alias("reason"), _products().alias("products"),
    ).persist()
    try:
        validated_responses(batch).where(~F.col("accepted")).write.parquet(f"{root}/quarantine/{write}")
        latest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("attempt"), F.desc("fetched_at"), F.desc("response_id"))
        counted = batch.where("accepted").withColumn("place", F.row_number().over(latest)).where("place = 1")
        records = counted.where(deny_filter()).select(*PAGE_KEY, "slug", F.inline("products"))
        records.select(*[c for c in RECORD_SCHEMA.names if c != "write"]).write.parquet(f"{root}/records/{write}")
        counted.select(*[c for c in PAGE_SCHEMA.names if c != "write"]).write.parquet(f"{root}/pages/{write}")
    finally:
        batch.unpersist()


def ingest_stream(spark: SparkSession, pages_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the stream over everything that is new and return the product table.

    ``root`` holds the tables and the checkpoint: a later call with the same folder
    goes on where the last one ended.
    """
    schema = spark.read.parquet(pages_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(pages_path))
    q = (
        stream.writeStream.foreachBatch(lambda df, i: add_batch(df, root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return product_table(spark, root)


def product_table(spark: SparkSession, root: str) -> DataFrame:
    """Records of the latest accepted attempt of every page."""
    pages = _read_or_empty(spark, f"{root}/pages", PAGE_SCHEMA)
    latest = pages.groupBy(*PAGE_KEY).agg(F.max_by("write", F.struct("attempt", "fetched_at", "response_id", "write")).alias("write"))
    records = _read_or_empty(spark, f"{root}/records", RECORD_SCHEMA)
    return records.join(latest, [*PAGE_KEY, "write"], "left_semi").select(*OUTPUT)
