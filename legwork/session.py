"""Where jobs keep the tables and checkpoints they write.

Everything a job persists goes under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage that every executor can reach. Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at shared storage "
            "(HDFS, S3, ...) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="legwork-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/legwork/{job}/{uuid.uuid4().hex}"
