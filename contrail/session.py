"""Where jobs put their intermediate output: the session's checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Reads the folder set with SparkContext.setCheckpointDir or the
    spark.checkpoint.dir setting. Only a local-mode session without one gets a
    fresh folder of its own; a cluster session without one is an error, since a
    folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/contrail-{name}-{uuid.uuid4().hex}"
