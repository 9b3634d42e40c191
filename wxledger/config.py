"""Session settings the jobs rely on: the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession



def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write staged batches, checkpoints and their own tables below it, so
    that lineage can be cut and work survives a lost executor.  When no folder
    is configured and Spark runs in local mode (tests, a laptop), a private
    folder is created; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="wxledger-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job under the shared folder."""
    return f"{checkpoint_root(spark)}/wxledger/{name}-{uuid.uuid4().hex[:12]}"
