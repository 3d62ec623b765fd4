"""Where jobs keep their outputs and lineage cuts.

All intermediate and output folders a job chooses for itself live under the
session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
points at shared storage.  Only a local-mode session without that setting gets
a fresh folder of its own, so nothing is ever written to an executor's local
disk on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local sessions that lack one."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect client has no context; the server owns the setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir on the Spark Connect server") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflife-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
        "so jobs can cut lineage and keep their outputs"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder URI for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(job: str) -> str:
    """A catalog-safe table name unique to one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:10]}"
