"""Membership runs and conceded points of a small made-up league."""

from __future__ import annotations

from fantasy_spark import jobs
from fantasy_spark.operators.matchups import membership_spans
from fantasy_spark.sources.tables import LeagueTables
from tests.league_builder import at, doc, done, hero, millis, player, standard_teams, team, write_league


def side(tid: int | None, *players: tuple[int, float]):
    return team(tid, *(player(pid, hero("Tracer", eliminations=2.0 * points)) for pid, points in players))


def test_a_player_has_a_run_for_each_unbroken_time_in_a_team(spark):
    sides = [(1, "Alpha", "ALP"), (2, "Beta", "BET")]
    teams = standard_teams() | {"match_stages": [(m, 1, 1, "S1W1") for m in range(20, 27)]}
    folder = write_league(
        spark,
        **teams,
        match_feed=[(m, None if m == 20 else millis(m), sides) for m in range(20, 27)],
        match_details=[(m, at(m), [(1,), (0,)], done(1, state="PENDING" if m == 26 else "CONCLUDED")) for m in range(20, 27)],
        map_docs=[
            doc(21, 1, 1, side(1, (7, 1.0))),
            doc(22, 1, 1, side(2, (8, 1.0))),
            doc(23, 1, 1, side(1, (7, 2.0))),
            doc(24, 1, 1, side(2, (7, 4.0)), side(1, (7, 8.0)), side(None, (7, 100.0))),
            doc(25, 1, 1, side(2, (7, 16.0))),
            doc(20, 1, 1, side(1, (7, 32.0))),
            doc(26, 1, 1, side(1, (7, 64.0))),
        ],
    )
    rows = membership_spans(LeagueTables(spark, folder).map_docs, jobs.match_schedule(spark, folder))
    found = rows.select("playerID", "teamID", "first_match", "last_match", "matches", "points").collect()
    # Match 20 has no start and comes last; match 22 goes on without player 7; match 24 counts for both teams.
    assert sorted(map(tuple, found)) == [(7, 1, 20, 20, 1, 32.0), (7, 1, 21, 24, 3, 11.0), (7, 2, 24, 25, 2, 20.0), (8, 2, 22, 22, 1, 1.0)]


def test_points_are_conceded_by_the_other_side(spark):
    sides = [(1, "Alpha", "ALP"), (2, "Beta", "BET")]
    rates = (600.0, 1.0, 10.0, 5.0, 0.0, 2000.0, 1.0)
    folder = write_league(
        spark,
        **standard_teams(),
        player_feed=[(101, "Ann", [((1,),)]), (102, "Bob", [((1,),), ((2,),)]), (103, "Cy", [((3,),)])],
        match_feed=[(10, millis(0), sides), (11, millis(9), sides), (12, millis(20), [(1, "Alpha", "ALP"), (1, "Alpha", "ALP")])],
        match_details=[(m, at(30), [(1,), (0,)], done(1)) for m in (10, 11, 12)],
        map_docs=[doc(m, 1, 2, side(1, (101, 3.0), (102, 5.0), (103, 7.0))) for m in (10, 11, 12)],
        season_feed=[(1, "ann", "tank", "ALP", 1, *rates), (2, "ANN", "support", "ALP", 1, *rates)],
    )
    rows = sorted(map(tuple, jobs.points_conceded(spark, folder).collect()))
    # Bob belongs to both teams and counts against both; Cy's team does not play; Ann has two season records.
    assert rows == [(1, "FreeAgent", 2, 2, 5.0), (2, "FreeAgent", 2, 2, 5.0), (2, "support", 2, 2, 3.0), (2, "tank", 2, 2, 3.0)]
