"""Scoring formulas and time conversion against known values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fantasy_spark.functions import columns as C


def one(spark, expr, **values):
    row = spark.createDataFrame([tuple(values.values())], list(values)).select(expr.alias("x"))
    return row.first().x


@pytest.mark.parametrize(
    "elims,healing,damage,expected",
    [
        (13.45945816364658, 10726.855378192657, 8185.050609642676, 25.641635069658623),
        (17.72094144798013, 0.0, 7651.984555745171, 16.512455279735235),
    ],
)
def test_points_per_ten_minutes(spark, elims, healing, damage, expected):
    got = one(spark, C.points_per_10m(F.col("e"), F.col("h"), F.col("d")), e=elims, h=healing, d=damage)
    assert got == expected


def test_minutes_and_total_points(spark):
    p10 = 25.641635069658623
    minutes = one(spark, C.minutes_played(F.col("s")), s=7801.205570340157)
    assert minutes == 130.02009283900261
    total = one(spark, C.total_points(F.col("p"), F.col("m")), p=p10, m=minutes)
    assert total == 333.39277723008394


@pytest.mark.parametrize(
    "millis,expected",
    [(1550188800000, dt.datetime(2019, 2, 15)), (1550456400000, dt.datetime(2019, 2, 18, 2, 20))],
)
def test_match_time_is_utc(spark, millis, expected):
    got = one(spark, F.date_format(C.match_time(F.col("t")), "yyyy-MM-dd HH:mm:ss"), t=millis)
    assert got == expected.strftime("%Y-%m-%d %H:%M:%S")


def test_hero_points_ignore_deaths(spark):
    got = one(spark, C.hero_points(F.col("e"), F.col("d"), F.col("h")), e=10.0, d=2500.0, h=1500.0)
    assert got == 9.0


def test_contest_label_keeps_a_missing_side_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    got = [r.x for r in df.select(C.contest_label(F.col("a"), F.col("b")).alias("x")).collect()]
    assert got == ["A vs. B", None]


def test_play_ratio_is_null_without_team_maps(spark):
    df = spark.createDataFrame([(1, 2), (1, 0)], "p long, t long")
    got = [r.x for r in df.select(C.play_ratio(F.col("p"), F.col("t")).alias("x")).collect()]
    assert got == [0.5, None]
