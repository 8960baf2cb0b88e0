"""Where jobs keep durable state: the shared checkpoint folder named by the session.

On a cluster ``spark.checkpoint.dir`` must name a folder every executor can reach (HDFS,
object store); jobs put their stored tables, progress records and lineage checkpoints
below it. Only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def storage_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for ``name`` under the checkpoint root; a new one per call when ``fresh``."""
    root = checkpoint_root(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/tillroll/{leaf}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in a new folder and read back, for results that are used several times."""
    path = storage_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path and os.path.isabs(path)
