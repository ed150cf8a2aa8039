"""Where jobs write: a folder under the cluster's shared checkpoint directory.

The checkpoint directory (``spark.checkpoint.dir`` or the one set on the
SparkContext) is the folder every executor can reach, so landed tables,
loads, exports and checkpoints all live below it.  Only a local-mode session
without the setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext).  Only
    a local-mode session without one gets its own fresh folder; on a cluster a
    missing setting is an error, since a machine-local folder is not shared.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and spark.sparkContext.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's output, below the shared folder."""
    return f"{shared_folder(spark)}/aisle/{purpose}/{uuid.uuid4().hex}"
