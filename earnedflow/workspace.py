"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

Jobs that publish or stage tables need durable shared storage, the folder the
cluster names in ``spark.checkpoint.dir``.  When a local session has none, a
fresh folder is made and set as the checkpoint folder; a cluster session
without one is an error, since a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="earnedflow-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root; nothing else writes there."""
    return f"{shared_root(spark)}/earnedflow/{job}/{uuid.uuid4().hex}"
