"""Session helpers: a configured SparkSession and a shared working folder.

Jobs that write (sinks, checkpoints, staged tables) put their files under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent on a local master (tests, a laptop) does :func:`work_dir` make a private
temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "snapcount",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  If unset and the master is local, a
    private temporary folder is created and registered as the checkpoint dir;
    on a cluster an unset value is an error, since a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="snapcount-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the work dir for one run of a job; whoever writes there creates it."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
