"""Ranking a whole table by value ranges equals standard competition ranking."""

from __future__ import annotations

import random

from fantasy_spark.operators.ranking import rank_overall, rank_within


def competition_ranks(values):
    """1 + the number of strictly higher values, comparing at six decimals."""
    keys = [None if v is None else round(v, 6) for v in values]
    known = [k for k in keys if k is not None]
    return [
        1 + sum(1 for o in known if o > k) if k is not None else None for k in keys
    ]


def test_rank_overall_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    # Made-up scores: many ties, values equal up to float noise, and a few nulls.
    values = [float(rng.randint(0, 40)) for _ in range(300)]
    values += [10.0 + 1e-12, 10.0 - 1e-12, 7.5, 7.5]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, points double")
    got = {r.id: r.rank for r in rank_overall(df, "points", ranges=7).collect()}
    expected = competition_ranks(values)
    assert got == {i: r for i, r in enumerate(expected)}


def test_rank_overall_keeps_null_values(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 3.0), (4, 1.0)], "id long, points double")
    got = {r.id: r.rank for r in rank_overall(df, "points").collect()}
    assert got[1] == got[3] == 1 and got[4] == 3 and 2 in got


def test_rank_within_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame(
        [("a", 5.0), ("a", 4.0), ("a", 4.0), ("a", 1.0), ("b", 2.0)], "g string, points double"
    )
    got = sorted((r.g, r.points, r.rank) for r in rank_within(df, ["g"], "points", 2).collect())
    assert got == [("a", 4.0, 2), ("a", 4.0, 2), ("a", 5.0, 1), ("b", 2.0, 1)]
