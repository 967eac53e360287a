"""Builds small made-up leagues as folders of source tables for tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from fantasy_spark.sources.schemas import SOURCES

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 2, 14, 20, 0, tzinfo=UTC)


def at(hours: float) -> dt.datetime:
    """A landing time ``hours`` after the made-up season's first match."""
    return T0 + dt.timedelta(hours=hours)


def millis(hours: float) -> int:
    return int(at(hours).timestamp() * 1000)


def hero(name: str, **stats: float | None) -> tuple:
    return (name, [(k, v) for k, v in stats.items()])


def player(pid: int, *heroes: tuple) -> tuple:
    return (pid, list(heroes))


def team(tid: int, *players: tuple) -> tuple:
    return (tid, list(players))


def doc(match: int, game: int, hours: float, *teams: tuple) -> tuple:
    return (match, game, at(hours), list(teams))


def done(*numbers: int, state: str | None = "CONCLUDED") -> list[tuple]:
    return [(n, state) for n in numbers]


def write_league(spark: SparkSession, **tables: list[tuple]) -> str:
    """Writes each named source table (empty when not given) to a new folder."""
    folder = tempfile.mkdtemp(prefix="league-")
    for name, schema in SOURCES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def standard_teams() -> dict[str, list[tuple]]:
    """Two known pro teams and a calendar for matches 10-14; team 3 is unknown
    to the team feed."""
    return {
        "team_feed": [((1, "Alpha", "ALP"),), ((2, "Beta", "BET"),), ((1, "Alpha", "ALP"),)],
        "match_stages": [(10, 1, 1, "S1W1"), (11, 1, 1, "S1W1"), (12, 1, 2, "S1W2"),
                         (14, 1, 2, "S1W2")],
    }
