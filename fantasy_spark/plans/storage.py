"""Where stored tables, reports and streaming checkpoints live.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and the driver can reach it).  Only a local session without that
setting gets a fresh scratch folder, made once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, read from the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fantasy-spark-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/fantasy_spark/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes the shuffle files of each query when the query ends.

    Otherwise they stay until the driver collects its memory, and the disks of a job with
    many queries hold the shuffles of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def report_path(spark: SparkSession, name: str) -> str:
    """The place of report ``name``, which is the same for every run."""
    return f"{shared_dir(spark)}/fantasy_spark/reports/{name}"
