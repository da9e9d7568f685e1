"""Shared scratch space for jobs that stage data.

Intermediate tables and stream checkpoints must live on storage that every
executor and a restarted driver can reach.  The cluster names that folder
in ``spark.checkpoint.dir``; this module derives fresh, uniquely named
subfolders from it and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/talentflow/{label}-{uuid.uuid4().hex}"
