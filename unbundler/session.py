"""Where jobs keep staged data: the cluster's shared checkpoint folder.

Staged snapshots and checkpoints must survive the loss of an executor, so they
go under ``spark.checkpoint.dir``, a folder every node can reach. When the
setting is missing and Spark runs in local mode (one machine), a fresh
temporary folder is used instead; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or, in local mode, a temp folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="unbundler-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all nodes")
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one job's tables and stage."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def drop_workspace(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate tables that the calling job made itself and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
