"""The run log: next run id, per-run status lines, id races and redaction.

The log holds two rows per run (``Started`` and ``Completed``/``Error``), so
every aggregation here is keyed by (namespace, run_id) and stays small.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.feeds import NAMESPACE_FEED

STARTED, COMPLETED, ERROR = "Started", "Completed", "Error"
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_status", T.StringType()),
    T.StructField("run_config", T.StringType()),
    T.StructField("run_log", T.StringType()),
])


def feed_of(namespace: Column) -> Column:
    expr = None
    for ns, code in NAMESPACE_FEED.items():
        expr = F.when(namespace == ns, F.lit(code)) if expr is None else expr.when(namespace == ns, F.lit(code))
    return expr


def next_run_id(log: DataFrame, namespaces: list[str] | None = None) -> DataFrame:
    """``max(run_id) + 1`` per namespace, 1 for a namespace without rows."""
    ids = log.groupBy("namespace").agg(F.max("run_id").alias("m"))
    if namespaces is not None:
        spark = log.sparkSession
        wanted = spark.createDataFrame([(n,) for n in namespaces], "namespace string")
        ids = wanted.join(ids, "namespace", "left")
    return ids.select("namespace", (F.coalesce("m", F.lit(0)) + 1).cast("bigint").alias("next_run_id"))


def _closing() -> Column:
    return F.col("run_status").isin(COMPLETED, ERROR)


def _last_closing_status() -> Column:
    # Latest closing row; on a tie at that time Error wins over Completed.
    order = F.struct(F.col("run_timestamp"), (F.col("run_status") == ERROR))
    return F.max_by(F.when(_closing(), F.col("run_status")), F.when(_closing(), order))


def audit_run_summary(log: DataFrame) -> DataFrame:
    """One status line per (namespace, run_id)."""
    started = F.col("run_status") == STARTED
    g = log.groupBy("namespace", "run_id").agg(
        F.min(F.when(started, F.col("run_timestamp"))).alias("started_at"),
        F.max(F.when(_closing(), F.col("run_timestamp"))).alias("ended_at"),
        _last_closing_status().alias("last_status"),
        F.count(F.when(started, True)).alias("started_rows"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return g.select(
        "namespace", "run_id", "started_at", "ended_at",
        F.coalesce("last_status", F.lit("Unfinished")).alias("final_status"),
        F.col("started_rows").cast("bigint").alias("started_rows"),
        duration.cast("double").alias("duration_s"),
    )


def run_id_conflicts(log: DataFrame) -> DataFrame:
    """Run ids taken by two or more runs at once (two or more Started rows)."""
    started = F.col("run_status") == STARTED
    g = log.groupBy("namespace", "run_id").agg(
        F.count(F.when(started, True)).cast("bigint").alias("started_rows"),
        F.min(F.when(started, F.col("run_timestamp"))).alias("first_start"),
        F.max(F.when(started, F.col("run_timestamp"))).alias("last_start"),
        F.count(F.when(_closing(), True)).cast("bigint").alias("closing_rows"),
    )
    return g.where(F.col("started_rows") >= 2).select(
        "namespace", "run_id", "started_rows", "first_start", "last_start", "closing_rows"
    )


def completed_runs(log: DataFrame) -> DataFrame:
    """(feed, run_id) of runs with a Completed row."""
    return (
        log.where(F.col("run_status") == COMPLETED)
        .select(feed_of(F.col("namespace")).alias("feed"), "run_id")
        .where(F.col("feed").isNotNull())
        .distinct()
    )


def unfinished_runs(log: DataFrame) -> DataFrame:
    """(feed, run_id) with a Started row and no Completed row."""
    g = log.groupBy("namespace", "run_id").agg(
        F.max(F.col("run_status") == STARTED).alias("s"),
        F.max(F.col("run_status") == COMPLETED).alias("c"),
    )
    return g.where(F.col("s") & ~F.col("c")).select(
        feed_of(F.col("namespace")).alias("feed"), "run_id"
    ).where(F.col("feed").isNotNull())


SECRET_WORDS = ("key", "password", "secret", "token")
MASK = "***"


def _config_redactor():
    """Build the Arrow-batched redaction UDF.

    Everything it needs is defined here, so the function travels to executors
    by value and does not require this package to be installed there.
    """
    pattern = re.compile("|".join(SECRET_WORDS), re.IGNORECASE)

    def redact_value(value):
        if isinstance(value, dict):
            return {k: (MASK if pattern.search(k) else redact_value(v)) for k, v in value.items()}
        if isinstance(value, list):
            return [redact_value(v) for v in value]
        return value

    def redact_text(text):
        if text is None:
            return None
        try:
            doc = json.loads(text)
        except ValueError:
            return None
        return json.dumps(redact_value(doc), ensure_ascii=False)

    @F.pandas_udf(T.StringType())
    def redact(configs: pd.Series) -> pd.Series:
        return configs.map(redact_text)

    return redact


def redact_run_config(log: DataFrame) -> DataFrame:
    """The run log with secrets masked in ``run_config``.

    A value at any depth whose key contains key, password, secret or token
    (any case) becomes ``***``; text that is not JSON becomes null.  Configs
    are small documents of arbitrary shape, so each is rewritten by a short
    Arrow-batched Python helper; the log has two rows per run.
    """
    redact = _config_redactor()
    return log.select(
        "run_timestamp", "namespace", "run_id", "run_status",
        redact(F.col("run_config")).alias("run_config"), "run_log",
    )


def empty_run_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RUN_LOG_SCHEMA)


# DuckDB statements over the ``run_log`` table computing the same results.
NEXT_RUN_ID_SQL = """
SELECT namespace, CAST(max(run_id) + 1 AS BIGINT) AS next_run_id
FROM run_log GROUP BY namespace
"""

AUDIT_RUN_SUMMARY_SQL = """
SELECT namespace, run_id,
       min(run_timestamp) FILTER (WHERE run_status = 'Started') AS started_at,
       max(run_timestamp) FILTER (WHERE run_status IN ('Completed', 'Error')) AS ended_at,
       coalesce(arg_max(run_status, epoch_us(run_timestamp) * 2 + CAST(run_status = 'Error' AS INTEGER))
                FILTER (WHERE run_status IN ('Completed', 'Error')), 'Unfinished') AS final_status,
       CAST(count(*) FILTER (WHERE run_status = 'Started') AS BIGINT) AS started_rows,
       (epoch_us(max(run_timestamp) FILTER (WHERE run_status IN ('Completed', 'Error')))
        - epoch_us(min(run_timestamp) FILTER (WHERE run_status = 'Started'))) / 1e6 AS duration_s
FROM run_log GROUP BY namespace, run_id
"""

RUN_ID_CONFLICTS_SQL = """
SELECT namespace, run_id,
       CAST(count(*) FILTER (WHERE run_status = 'Started') AS BIGINT) AS started_rows,
       min(run_timestamp) FILTER (WHERE run_status = 'Started') AS first_start,
       max(run_timestamp) FILTER (WHERE run_status = 'Started') AS last_start,
       CAST(count(*) FILTER (WHERE run_status IN ('Completed', 'Error')) AS BIGINT) AS closing_rows
FROM run_log GROUP BY namespace, run_id
HAVING count(*) FILTER (WHERE run_status = 'Started') >= 2
"""
