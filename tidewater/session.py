"""Session helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Telemetry times are UTC instants and trip times are zone-less wall-clock
    values; with a UTC session both render and bucket the same way on every
    machine.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or write intermediate
    tables put them here.  On a cluster the setting must be present.  Only a
    local-mode session without it (tests, a laptop) gets a fresh temporary
    folder, which is then recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            # Set at runtime rather than at start-up: let checkpoint() use it too.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
