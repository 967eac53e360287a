"""A refresh leaves no shuffle files of its finished queries behind."""

from __future__ import annotations

import os

from fantasy_spark.plans.storage import shuffles_removed


def shuffle_files(spark) -> set[str]:
    """Data files of shuffles in the folders of this session's block manager."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for top in folders for _, _, names in os.walk(top.toString()) for name in names if name.startswith("shuffle_")}


def test_shuffle_files_go_with_their_query(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(name), shuffle_files(spark)
    with shuffles_removed(spark):
        rows = spark.range(100).repartition(4, "id")
        assert len(rows.collect()) == 100
    assert not shuffle_files(spark) - before
    assert spark.conf.get(name) == setting
    kept = spark.range(100).repartition(4, "id")
    assert len(kept.collect()) == 100 and shuffle_files(spark) - before
