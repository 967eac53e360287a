"""Versions of map documents: what counts as a change, and reading an earlier state back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fantasy_spark.operators import versions
from fantasy_spark.sources.schemas import MAP_DOCS
from fantasy_spark.sources.tables import LeagueTables
from tests.conftest import data_dir

DAY = dt.datetime(2031, 2, 13, 23, 0)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def team(*ids: int | None) -> list:
    return [(i, None) for i in ids]


def test_changes_of_made_up_polls(spark):
    # Made-up polls: a repeat, an unchanged poll on the next day, a return to old content, nulls that move.
    polls = [(0, team(1)), (0, team(1)), (0.5, team(1)), (2, team(1)), (3, team(1, None)), (4, team(None, 1)), (5, None), (6, []), (7, team(1))]
    rows = [(9, 1, at(h), teams) for h, teams in reversed(polls)] + [(9, 2, at(1), None)]
    docs = spark.createDataFrame(rows, "esports_match_id long, game_number int, fetched_at timestamp, teams " + MAP_DOCS["teams"].dataType.simpleString())
    found = versions.map_doc_history(docs).orderBy("game_number", "valid_from").collect()
    spans = [(r.game_number, r.valid_from, r.valid_to, r.polls) for r in found]
    starts = [0, 3, 4, 5, 6, 7]
    assert spans == [
        *((1, at(a), at(b) if b else None, 4 if a == 0 else 1) for a, b in zip(starts, [*starts[1:], None])),
        (2, at(1), None, 1),
    ]
    assert found[3].teams is None and found[4].teams == [] and [t.esports_team_id for t in found[2].teams] == [None, 1]


def test_an_earlier_state_is_what_the_latest_poll_said(spark):
    docs = LeagueTables(spark, data_dir("odd")).map_docs
    history = versions.map_doc_history(docs)
    middle = docs.agg(F.timestamp_seconds(F.avg(F.unix_seconds("fetched_at"))).alias("t")).first().t
    digest = versions.content_digest("teams").alias("content")
    latest = docs.where(F.col("fetched_at") <= F.lit(middle)).groupBy(*versions.MAP).agg(F.max_by(F.struct("teams"), "fetched_at").alias("d"))
    expected = latest.select(*versions.MAP, "d.teams").select(*versions.MAP, digest).collect()
    got = versions.docs_as_of(history, middle).select(*versions.MAP, digest).collect()
    assert expected and sorted(got) == sorted(expected)
    assert history.agg(F.sum("polls")).first()[0] == docs.count()
