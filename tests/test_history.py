"""Earlier states of a small made-up league, worked out by hand, and a full run per day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fantasy_spark import jobs
from fantasy_spark.operators import history
from fantasy_spark.sources.tables import LeagueTables
from tests.league_builder import at, doc, done, hero, millis, player, standard_teams, team, write_league


def ann(points: float):
    return team(1, player(101, hero("Tracer", eliminations=2.0 * points)))


def bob(points: float):
    return team(2, player(102, hero("Rein", eliminations=2.0 * points)))


@pytest.fixture(scope="module")
def league(spark):
    """One match whose documents land over four days and whose completion is taken back for a day.

    The season's first match starts at 20:00, so 4 hours later it is the next day.
    """
    return write_league(
        spark,
        **standard_teams(),
        player_feed=[(101, "Ann", [((1,),), ((2,),)]), (102, "Bob", [((2,),)])],
        match_feed=[(10, millis(0), [(1, "Alpha", "ALP"), (2, "Beta", "BET")]), (11, None, [(1, "Alpha", "ALP"), (2, "Beta", "BET")])],
        match_details=[
            (10, at(5), [(1,), (0,)], done(1)),
            (10, at(30), [(1,), (0,)], done(1, 2, state="PENDING")),
            (10, at(54), [(1,), (1,)], done(1, 2)),
            (10, at(54), [(1,), (1,)], done(1, 2)),
            (11, at(5), [(1,), (0,)], done(1)),
        ],
        map_docs=[
            doc(10, 1, 1, ann(1)),
            doc(10, 1, 2, ann(3), bob(4)),
            doc(10, 2, 3, ann(5)),
            doc(10, 1, 55, ann(7)),
            doc(10, 1, 55, ann(7)),
            doc(11, 1, 1, ann(100)),
            doc(11, 1, 80, ann(200)),
        ],
    )


def day(n: int) -> dt.date:
    return dt.date(2031, 2, 14) + dt.timedelta(days=n)


def test_daily_totals_follow_documents_and_completion(spark, league):
    t = LeagueTables(spark, league)
    one = [df.where(F.col(c) == 10) for df, c in ((t.map_docs, "esports_match_id"), (t.match_details, "id"))]
    rows = history.daily_run_history(one[0], t.match_feed, one[1], t.match_stages, t.player_feed).collect()
    # Day 0: not known as completed.  Day 1: map 1.  Day 2: a pending map.  Day 3: both maps, a new document without Bob.
    assert sorted(map(tuple, rows)) == [(day(1), "S1W1", 1, 2, 7.0), (day(3), "S1W1", 2, 1, 12.0)]


def test_every_day_equals_a_full_run_on_what_had_landed(spark, league):
    t = LeagueTables(spark, league)
    found = {(r.day, r.tag): (r.maps, r.players, r.points) for r in jobs.daily_run_history(spark, league).collect()}
    expected = {}
    for n in range(5):
        seen = [df.where(F.col("fetched_at") < F.lit(str(day(n + 1))).cast("timestamp")) for df in (t.map_docs, t.match_details)]
        facts = jobs.docs.hero_facts(seen[0], t.match_feed, seen[1], t.match_stages, t.player_feed, t.team_feed)
        once = facts.select("playerID", "matchID", "game", "hero", "points", "tag").distinct()
        for r in once.groupBy("tag").agg(F.count_distinct("matchID", "game"), F.count_distinct("playerID"), F.sum("points")).collect():
            expected[day(n), r[0]] = tuple(r)[1:]
    landed = {r.day for r in history.landing_days(t.map_docs, t.match_details).collect()}
    assert found == {key: value for key, value in expected.items() if key[0] in landed} and len(found) > 2


def test_corrections_show_only_what_late_documents_moved(spark, league):
    rows = jobs.score_corrections(spark, league).select("name", "teamName", "matchID", "early_points", "final_points", "delta")
    # Match 11 has no start, so it has no deadline; Bob is missing from the last document of map 1.
    assert sorted(map(tuple, rows.collect())) == [
        ("ANN", "Alpha", 10, 8.0, 12.0, 4.0),
        ("ANN", "Beta", 10, 8.0, 12.0, 4.0),
        ("BOB", "Beta", 10, 4.0, None, -4.0),
    ]
    assert jobs.score_corrections(spark, league, hours=1e6).isEmpty()


def test_sessions_end_at_gaps(spark):
    docs = [doc(1, 1, h) for h in (0, 0.5, 0.5, 1.5, 1.5 + 1 / 3600, 4)] + [doc(1, 2, 1.0)]
    details = [(1, at(2.5 + 1 / 3600), [], []), (2, at(0), [], []), (2, at(1.001), [], [])]
    folder = write_league(spark, map_docs=docs, match_details=details)
    rows = jobs.landing_sessions(spark, folder).collect()

    def hours(time: dt.datetime) -> float:
        return round((time - at(0).replace(tzinfo=None)).total_seconds() / 3600, 3)

    found = sorted((r.matchID, hours(r.started), hours(r.ended), r.docs, r.details, r.maps) for r in rows)
    # A gap of exactly an hour keeps a session together.
    assert found == [(1, 0.0, 2.5, 5, 1, 2), (1, 4.0, 4.0, 1, 0, 1), (2, 0.0, 0.0, 0, 1, 0), (2, 1.001, 1.001, 0, 1, 0)]
