"""Runs that fall silent before they have ended.

Landed pages and audit rows are read as streams, and each is a sign of life of its run.  The
stream only keeps these narrow signs; the file sink and the checkpoint write every one exactly
once, also after a restart.  Stalls are found among the stored signs, so late and unordered
arrivals give the same reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.operators.audit import COMPLETED, ERROR, feed_of
from aisle.streaming.runs import read_run_log_stream, stream_path

LIMIT_MINUTES = 30
_PAGES = "feed string, run_id bigint, fetched_at timestamp, response_id bigint"
SIGNS = "feed string, run_id bigint, at timestamp, response_id bigint, closing boolean"


def follow_signs(spark: SparkSession, pages_path: str, log_path: str, root: str) -> DataFrame:
    """Add all new signs of life to the table in ``root`` and return the whole table."""
    landed = spark.readStream.schema(_PAGES).parquet(stream_path(pages_path)).select(
        "feed", "run_id", F.col("fetched_at").alias("at"), "response_id", F.lit(False).alias("closing"))
    logged = read_run_log_stream(spark, log_path).select(
        feed_of(F.col("namespace")).alias("feed"), "run_id", F.col("run_timestamp").alias("at"), F.lit(None).cast("bigint").alias("response_id"),
        F.col("run_status").isin(COMPLETED, ERROR).alias("closing"))
    query = landed.union(logged).where("feed is not null").writeStream.format("parquet").option(
        "checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start(f"{root}/signs")
    query.awaitTermination()
    return spark.read.schema(SIGNS).parquet(f"{root}/signs")


def stalls(signs: DataFrame, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Every silence of more than ``limit_minutes`` that begins before its run has ended.

    A silence that nothing has ended yet counts once any run shows a sign that much later.
    Signs are first put together by stretches of time as long as the limit.  No stall fits into a
    stretch, so a run is a few rows by then, however many pages it lands.
    """
    limit = limit_minutes * 60_000_000
    run = ["feed", "run_id"]
    # A response that was landed twice counts once, when it first arrived.
    pages = signs.where("response_id is not null").groupBy(*run, "response_id").agg(F.min("at").alias("at"))
    marks = signs.groupBy(*run, "at").agg(F.max("closing").alias("closing"), F.lit(0).cast("bigint").alias("responses")).union(
        pages.groupBy(*run, "at").agg(F.lit(False).alias("closing"), F.count("*").alias("responses")))
    stretches = marks.groupBy(*run, F.floor(F.unix_micros("at") / limit).alias("stretch")).agg(
        F.min("at").alias("first"), F.max(F.struct("at", "closing")).alias("last"), F.sum("responses").alias("responses"))
    in_order = Window.partitionBy(*run).orderBy("stretch")
    latest = signs.agg(F.max("at").alias("latest"))
    seen = stretches.select(
        *run, F.col("last.at").alias("stalled_at"), F.col("last.closing").alias("closing"), F.lead("first").over(in_order).alias("resumed_at"),
        F.sum("responses").over(in_order).alias("responses"))
    until = F.coalesce(F.col("resumed_at"), latest.scalar())
    return seen.where(~F.col("closing") & (F.unix_micros(until) - F.unix_micros("stalled_at") > limit)).select(
        *run, "stalled_at", "resumed_at", "responses")
