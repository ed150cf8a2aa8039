"""What is kept of products from run to run: dated versions and summaries of each month.

Both tables grow run by run, without reading the pages of earlier runs again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.functions import json as J
from aisle.operators.history import catalog_records
from aisle.operators.prices import completed_records
from aisle.plans.replay import merge_stored_table

VALUES = ("slug", "name", "brand", "size", "price")
VERSIONS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField("run_time", T.TimestampType()), T.StructField("run_id", T.LongType())]))),
])
#: log2 of the registers in a summary: 16 KB each, with a standard error of 0.8 %.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "feed string, run_id bigint, month date, sketch binary"


def seen_products(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Values of every product in every completed run, from its first record there."""
    def fields(rec, is_w):
        both = {"brand": ("$.Brand", "$.brand"), "size": ("$.PackageSize", "$.size")}
        return [F.when(is_w, J.string_at(rec, w)).otherwise(J.string_at(rec, c)).alias(name) for name, (w, c) in both.items()]

    records = completed_records(pages, log, *[lambda rec, is_w, k=k: fields(rec, is_w)[k] for k in (0, 1)])
    place = F.struct("category_pos", "page", "bundle_pos", "record_pos")
    return records.where("product_id is not null").groupBy("feed", "product_id", "run_time", "run_id").agg(
        F.min_by(F.struct(*VALUES), place).alias("product"))


def merge_versions(stored: DataFrame | None, seen: DataFrame) -> DataFrame:
    """Versions of all products after the runs in ``seen`` were added, in whatever order runs are merged.

    A version keeps the runs that saw it, so a run that arrives late can split one.  A run
    that is merged again replaces what it said before.
    """
    columns = ("feed", "product_id", "run_time", "run_id", "product")
    both = seen.select(*columns, F.lit(True).alias("new"))
    if stored is not None:
        earlier = stored.select("feed", "product_id", F.struct(*VALUES).alias("product"), F.explode("runs").alias("run"))
        both = both.unionByName(earlier.select("feed", "product_id", "run.*", "product", F.lit(False).alias("new")))
    one = both.groupBy("feed", "product_id", "run_id").agg(F.max_by(F.struct("run_time", "product"), "new").alias("last")).select(
        "feed", "product_id", "run_id", "last.*")
    in_order = Window.partitionBy("feed", "product_id").orderBy("run_time", "run_id")
    changed = ~F.col("product").eqNullSafe(F.lag("product").over(in_order))
    numbered = one.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order))
    return numbered.groupBy("feed", "product_id", "version").agg(
        F.first("product").alias("product"), F.array_sort(F.collect_list(F.struct("run_time", "run_id"))).alias("runs")
    ).select("feed", "product_id", "product.*", "runs")


def product_versions(pages: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Merge the completed runs of ``pages`` into the versions stored in ``root`` and return them with their dates.

    A version lasts until the next one of its product begins; the last one has no end.
    """
    seen = seen_products(pages, log)
    stored = merge_stored_table(pages.sparkSession, root, VERSIONS_SCHEMA, lambda versions: merge_versions(versions, seen))
    in_order = Window.partitionBy("feed", "product_id").orderBy("first")
    return stored.withColumn("first", F.col("runs")[0]).select(
        "feed", "product_id", F.col("first.run_id").alias("first_run_id"), F.col("first.run_time").alias("valid_from"),
        F.lead("first.run_time").over(in_order).alias("valid_to"), *VALUES)


def add_month_summaries(pages: DataFrame, root: str) -> DataFrame:
    """Add a summary of the products seen in each month for every run that ``root`` doesn't know yet; returns all summaries."""
    spark = pages.sparkSession
    try:
        known = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root}/summaries").select("feed", "run_id").distinct()
        pages = pages.join(known, ["feed", "run_id"], "left_anti")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
    seen = catalog_records(pages).where("product_id is not null").select(
        "feed", "run_id", F.trunc("fetched_at", "month").alias("month"), "product_id")
    summaries = seen.groupBy("feed", "run_id", "month").agg(F.hll_sketch_agg("product_id", F.lit(SKETCH_BITS)).alias("sketch"))
    summaries.write.mode("append").parquet(f"{root}/summaries")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root}/summaries")


def products_in_spans(summaries: DataFrame) -> DataFrame:
    """Estimated number of distinct products of each feed in every span of months, from summaries alone."""
    months = summaries.groupBy("feed", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    # One small row for each feed and month; a span's months are those between its ends.
    ends = months.groupBy("feed").agg(F.array_sort(F.collect_list("month")).alias("months"))
    firsts = ends.select("feed", "months", F.explode("months").alias("first_month"))
    spans = firsts.select("feed", "first_month", "months", F.explode("months").alias("last_month")).where("first_month <= last_month")
    parts = spans.select("feed", "first_month", "last_month", F.explode("months").alias("month")).where("month between first_month and last_month")
    union = parts.join(months, ["feed", "month"]).groupBy("feed", "first_month", "last_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    return union.select("feed", "first_month", "last_month", F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)).alias("products"))
