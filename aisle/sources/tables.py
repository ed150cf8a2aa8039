"""Reading the landed tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters (``feed``,
``run_id``, ``status``) into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_RESPONSES = "page_responses"
LISTING_RESPONSES = "listing_responses"
RUN_LOG = "run_log"
MANIFEST_FILES = "manifest_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    # A body may repeat a key; the last one counts, as in Python's json.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, root, PAGE_RESPONSES)


def listing_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTING_RESPONSES)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_LOG)


def manifest_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MANIFEST_FILES)
