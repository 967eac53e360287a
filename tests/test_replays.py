"""Replaying documents that a store already has."""

from __future__ import annotations

from pyspark.sql import functions as F

from fantasy_spark.plans.incremental import HeroFactStore
from fantasy_spark.plans.storage import run_dir
from fantasy_spark.sources.schemas import MAP_DOCS
from tests.test_lean_documents import document


def test_a_replay_reads_no_stats(spark):
    map_docs = document(spark, {"ana": [("damage", 2.0)]})
    store = HeroFactStore(spark, run_dir(spark, "replay"))
    assert store.merge(map_docs) == 1
    unreadable = F.when(F.col("game_number") > 0, F.raise_error(F.lit("stats were read"))).otherwise(F.col("teams"))
    assert store.merge(map_docs.withColumn("teams", unreadable.cast(MAP_DOCS["teams"].dataType))) == 0
