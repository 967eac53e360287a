"""Joins of the reports."""

from __future__ import annotations

from fantasy_spark.operators.reports import join_null_safe


def test_nulls_match_each_other_in_a_null_safe_join(spark):
    left = spark.createDataFrame([("A", None), ("A", "S1W1")], "name string, tag string")
    right = spark.createDataFrame([("A", None, 1), ("B", None, 2)], "name string, tag string, n int")
    assert [tuple(r) for r in join_null_safe(left, right, ["name", "tag"]).collect()] == [("A", None, 1)]
