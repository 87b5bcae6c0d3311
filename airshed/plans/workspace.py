"""Where jobs put tables they write when the caller names no location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and default output tables there because every
    executor can reach it and it survives the loss of any one machine.  When
    none is configured, a single-machine session (``local`` master) gets a
    fresh temporary folder; a cluster session gets an error, since a
    machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-checkpoint-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for table ``name``."""
    return f"{shared_dir(spark)}/airshed/{name}-{uuid.uuid4().hex}"
