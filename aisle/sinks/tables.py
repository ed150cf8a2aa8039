"""Table sinks: replace one table, route categories to their own targets,
append audit rows and set rejected responses apart.

Tables are Parquet datasets in shared storage.  Catalog tables get an explicit
location below the given root, so nothing lands in a machine-local warehouse.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.operators.audit import RUN_LOG_SCHEMA

log = logging.getLogger(__name__)

LOAD_METHODS = ("overwrite",)


def table_location(root: str, namespace: str, table: str) -> str:
    """Folder of ``namespace.table`` below ``root``; any Unicode name is allowed."""
    return f"{root}/{namespace}/{table}"


def load_overwrite(df: DataFrame, namespace: str, table: str, root: str,
                   load_method: str = "overwrite") -> DataFrame:
    """Replace table ``namespace.table`` (a Parquet folder below ``root``) with
    ``df``: its schema and rows.  The namespace folder is created if missing.
    Returns the table read back.

    Only ``overwrite`` is a load method; anything else raises before any change.
    Tables are addressed by path rather than through the session catalog, so
    category names with accents or other characters need no mangling.
    """
    if load_method not in LOAD_METHODS:
        raise ValueError(f"unknown load method {load_method!r}; expected one of {LOAD_METHODS}")
    path = table_location(root, namespace, table)
    df.write.mode("overwrite").parquet(path)
    log.info("replaced %s.%s", namespace, table)
    return df.sparkSession.read.parquet(path)


def load_tables(rows: DataFrame, root: str, load_method: str = "overwrite") -> DataFrame:
    """Replace every ``namespace`` and ``table_name`` in ``rows`` at once; other tables stay.

    Returns the replaced rows read back.  A load method other than ``overwrite``
    raises before any change.
    """
    if load_method not in LOAD_METHODS:
        raise ValueError(f"unknown load method {load_method!r}; expected one of {LOAD_METHODS}")
    load_per_category(rows, root, keys=("namespace", "table_name"))
    return read_partitioned(rows.sparkSession, root, rows.schema)


def load_per_category(df: DataFrame, path: str, keys: tuple[str, ...] = ("feed", "slug")) -> None:
    """Replace, for every ``keys`` value present in ``df``, that target's rows.

    Targets absent from ``df`` keep their data: the write uses dynamic
    partition overwrite, so only partitions receiving rows are replaced.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned dataset with a fixed schema, so that partition values
    such as slugs stay text instead of being inferred as numbers."""
    return spark.read.schema(schema).parquet(path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(RUN_LOG_SCHEMA).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    if _table_exists(spark, path):
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)
    return spark.createDataFrame([], RUN_LOG_SCHEMA)


def append_run_log(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append audit rows, creating the log if missing.

    Raises without writing when a row's key (namespace, run_timestamp, run_id,
    run_status) is already in the log.  Parquet enforces no keys, so the check
    is a semi join; one writer per namespace is assumed.
    """
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields])
    key = ["namespace", "run_timestamp", "run_id", "run_status"]
    existing = read_run_log(spark, path)
    clash = rows.join(existing.select(*key), key, "left_semi").limit(1).collect()
    if clash:
        raise ValueError(f"audit key already logged: {clash[0].asDict()}")
    rows.write.mode("append").parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Store rejected responses, replacing earlier quarantine rows of the same runs."""
    load_per_category(rejected, path, keys=("feed", "run_id"))
