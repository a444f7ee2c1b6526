"""Session-level helpers: the shared working folder and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a distributed file system every executor can
    reach).  Only a local-mode session without the setting gets a fresh
    temporary folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="valuepanel-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-existing folder under the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Later actions read the stored rows, so they see exactly the same values even
    if executors are lost and tasks are retried.  The rows are persisted while
    the checkpoint is written, so the plan runs once rather than once for the
    count and again for the files; a cache the caller already holds is used
    and kept.
    """
    shared_dir(df.sparkSession)
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
