"""A local Spark session configured for the league jobs.

On a cluster, build the session with the cluster's own settings; the jobs only
rely on the session time zone being UTC and on ``spark.checkpoint.dir`` naming
a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    app: str = "fantasy-spark",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    event_log_dir: str | None = None,
) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution, UTC time and no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if event_log_dir:
        builder = builder.config("spark.eventLog.enabled", "true").config(
            "spark.eventLog.dir", event_log_dir
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
