"""Following the run log as a stream: each run's current state.

A streaming aggregation keyed by (namespace, run_id) keeps, in Spark's state
store, the earliest ``Started`` time, the latest closing row and a row count.
Its state is one row per run, so it stays small; the checkpoint makes a
restart resume without losing or repeating updates, and the result does not
depend on arrival order because every aggregate is order-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.audit import COMPLETED, ERROR, RUN_LOG_SCHEMA, STARTED


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder, or a one-file glob."""
    return path if path.endswith("/") or "*" in path or "[" in path else path[:-1] + f"[{path[-1]}]"


def read_run_log_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(RUN_LOG_SCHEMA).parquet(stream_path(path))


def _closing() -> Column:
    return F.col("run_status").isin(COMPLETED, ERROR)


def run_states(log: DataFrame) -> DataFrame:
    """Per (namespace, run_id): started_at, state, ended_at, rows_seen.

    Works on a batch or a streaming DataFrame.
    """
    started = F.col("run_status") == STARTED
    order = F.struct(F.col("run_timestamp"), F.col("run_status") == ERROR)
    g = log.groupBy("namespace", "run_id").agg(
        F.min(F.when(started, F.col("run_timestamp"))).alias("started_at"),
        F.max_by(F.when(_closing(), F.col("run_status")), F.when(_closing(), order)).alias("closing"),
        F.max(F.when(_closing(), F.col("run_timestamp"))).alias("ended_at"),
        F.count("*").alias("rows_seen"),
    )
    return g.select(
        "namespace", "run_id", "started_at",
        F.coalesce("closing", F.lit("Running")).alias("state"),
        "ended_at", "rows_seen",
    )


def monitor_runs(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                 state_partitions: int = 8) -> DataFrame:
    """Process everything available in the log, keep the state table at
    ``out_path`` current, and return it.

    The state holds one row per run, so it is kept in ``state_partitions``
    partitions.  The stream runs in a child session (same SparkContext, own SQL
    settings), so the caller's shuffle settings stay untouched; the count is
    fixed by the checkpoint once the stream has run.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    states = run_states(read_run_log_stream(session, log_path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every run's state; rewriting it is idempotent.
        batch.write.mode("overwrite").parquet(out_path)

    q = (
        states.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_path)
