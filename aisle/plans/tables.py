"""Catalogue tables of a feed's categories: a schema for each, in a namespace for each run.

All tables are written by one job, as partitions of one dataset in shared storage.  Each one is
then registered under its name with the columns that its own records have, so readers see
separate tables and the number of Spark jobs doesn't grow with the number of categories.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.functions.names import shorten_name, table_name
from aisle.operators.flatten import infer_column_types, leaf_struct, leaves
from aisle.operators.history import materialize
from aisle.operators.records import w_records
from aisle.plans.ingest import PAGES_IN_FILE, typed_value
from aisle.sinks.tables import LOAD_METHODS, load_tables

log = logging.getLogger(__name__)

#: Where a record was landed.  Product columns are shortened and never hold an underscore, so no name can clash.
LANDED = ("run_id", "slug", "category_pos", "page", "bundle_pos", "record_pos")
#: Tables that are created in the catalog at the same time.
TABLES_AT_ONCE = 8


def catalog_name(name: Column) -> Column:
    """A name that Spark's catalog accepts: other characters than ASCII letters, digits and ``_`` become their code."""
    def plain(c: Column) -> Column:
        return F.when(c.rlike("^[0-9A-Za-z_]?$"), c).otherwise(F.concat(F.lit("u"), F.lower(F.hex(F.encode(c, "UTF-16BE")))))

    return F.array_join(F.transform(F.split(name, ""), plain), "")


def column_names(paths: list[str]) -> dict[str, str]:
    """Shortened column name of every path; a name that is taken, ignoring case, gets a number."""
    taken, names = {"namespace"}, {}
    for path in sorted(paths):
        short = name = shorten_name(path)
        number = 2
        while name.lower() in taken:
            name, number = f"{short}{number}", number + 1
        taken.add(name.lower())
        names[path] = name
    return names


def _register(spark: SparkSession, tables: DataFrame, schema: T.StructType, names: dict[str, str], root: str) -> None:
    """Create every table (``namespace``, ``table_name`` and its ``paths``) in the catalog, in place of an earlier one."""
    for row in tables.select("namespace").distinct().collect():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{row['namespace']}` LOCATION '{root}/databases/{row['namespace']}'")

    def create(row: Row) -> None:
        present = {names[path] for path in row["paths"]}
        own = T.StructType([f for f in schema if f.name in present or f.name.startswith("_")])
        table = f"`{row['namespace']}`.`{row['table_name']}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, f"{root}/namespace={row['namespace']}/table_name={row['table_name']}", "parquet", own)

    # Only names pass through here.  A table waits for storage most of the time, so several are created at once.
    with ThreadPoolExecutor(max_workers=TABLES_AT_ONCE) as pool:
        list(pool.map(create, tables.collect()))


def load_category_tables(pages: DataFrame, root: str, load_method: str = "overwrite") -> DataFrame:
    """Replace schema and rows of one table for each feed W run and category, below ``root``.

    The products of a run's category go to ``raw_<Name>Products`` in the namespace
    ``shop_w_run<run_id>``, with all their fields as columns.  A run in which two categories would
    share a table, ignoring case, loads nothing.  Returns the tables' rows with ``table_name``, the
    landed position, ``stockcode`` and ``name``.
    """
    if load_method not in LOAD_METHODS:
        raise ValueError(f"unknown load method {load_method!r}; expected one of {LOAD_METHODS}")
    spark = pages.sparkSession
    found = w_records(pages, lambda r: [leaves(r).alias("leaves")]).where("slug is not null")
    records = materialize(found.select(
        *LANDED, "leaves", F.concat(F.lit("shop_w_run"), "run_id").alias("namespace"), table_name(F.col("slug")).alias("_table_name")))
    clashing = records.groupBy("run_id", F.lower("_table_name")).agg(
        F.min("slug").alias("first"), F.max("slug").alias("last")).where("first != last").select("run_id").distinct()
    for row in clashing.collect():
        log.error("run %s loads nothing: two of its categories share a table name", row["run_id"])
    safe = records.join(F.broadcast(clashing), "run_id", "left_anti").withColumn("table_name", catalog_name(F.col("_table_name")))

    fields = safe.select("namespace", "table_name", F.explode("leaves").alias("leaf")).select("namespace", "table_name", "leaf.*")
    types = {r["path"]: r["spark_type"] for r in infer_column_types(fields.withColumn("feed", F.lit("W")), ["feed"]).collect()}
    names = column_names(list(types))
    columns = [typed_value(F.col(f"fields.f{k}"), types[path]).alias(name) for k, (path, name) in enumerate(names.items())]
    rows = safe.withColumn("fields", leaf_struct(list(names))).select(
        *[F.col(c).alias(f"_{c}") for c in LANDED], "_table_name", *columns, "namespace", "table_name")
    # Files grow with the data: a small table has one, and a large one is spread over its pages.
    loaded = load_tables(rows.repartition("namespace", "table_name", F.floor(F.col("_page") / PAGES_IN_FILE)), root, load_method)

    own = fields.groupBy("namespace", "table_name").agg(F.collect_set("path").alias("paths"))
    _register(spark, own, rows.schema, names, root)
    held = {c.lower(): c for c in rows.columns}
    stockcode, name = (F.col(f"`{held[c]}`") if c in held else F.lit(None) for c in ("stockcode", "name"))
    return loaded.select(
        F.col("_run_id").alias("run_id"), F.col("_table_name").alias("table_name"), *[F.col(f"_{c}").alias(c) for c in LANDED[1:]],
        stockcode.cast("string").try_cast("bigint").alias("stockcode"), name.cast("string").alias("name"))
