"""Map documents are not sorted in the tasks that read them, whose files hold many times their size in rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from fantasy_spark.operators import documents as docs
from fantasy_spark.operators import versions
from fantasy_spark.sources.schemas import MAP_DOCS


def reading_stage(df: DataFrame) -> str:
    """The plan below its last exchange: what the tasks do that read the input."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange ") :]


def test_latest_documents_are_sorted_after_the_shuffle(spark):
    latest = docs.latest_map_docs(spark.createDataFrame([], MAP_DOCS))
    assert "Exchange hashpartitioning" in reading_stage(latest) and "Sort" not in reading_stage(latest)


def test_the_documents_of_versions_are_sorted_after_the_shuffle(spark):
    history = versions.map_doc_history(spark.createDataFrame([], MAP_DOCS))
    assert "Exchange hashpartitioning" in reading_stage(history) and "Sort" not in reading_stage(history)


def test_current_documents_are_sorted_after_the_shuffle(spark):
    current = docs.current_docs(spark.createDataFrame([], MAP_DOCS), docs.SCORED_STATS)
    assert "Exchange hashpartitioning" in reading_stage(current) and "Sort" not in reading_stage(current)


def test_partitions_of_documents_are_not_merged(spark):
    # Made-up polls of a few maps without stats; they would fit one partition.
    polls = spark.createDataFrame([(match, 1, dt.datetime(2031, 2, 14), []) for match in range(20)], MAP_DOCS)
    assert docs.latest_map_docs(polls).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
