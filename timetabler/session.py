"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins from
# runtime sizes (a small side becomes a broadcast, a hot key is split).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "timetabler", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for trials and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    SparkContext's checkpoint dir).  Only a local-mode session without one
    gets a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    current = tempfile.mkdtemp(prefix="timetabler-")
    sc.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
