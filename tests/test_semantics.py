"""Rules of the league jobs on small made-up inputs, including odd rows."""

from __future__ import annotations

import pytest

from fantasy_spark import jobs
from fantasy_spark.operators import reports as rep
from fantasy_spark.operators import scoring as score
from tests.league_builder import (
    at,
    doc,
    done,
    hero,
    millis,
    player,
    standard_teams,
    team,
    write_league,
)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def league(spark):
    """A made-up league with re-polled maps, repeated stats, a two-team player,
    a player of an unknown team, an unknown player id and odd matches."""
    def ann(*heroes):
        return player(101, *heroes)

    return write_league(
        spark,
        **standard_teams(),
        player_feed=[
            (101, "Ann", [((1,),)]),
            (102, "bob", [((2,),)]),
            (103, "Cy", [((1,),), ((2,),)]),
            (104, "Dee", [((3,),)]),
            (105, "Eve", []),
            (106, "Fay", [(None,)]),
        ],
        match_feed=[
            (10, millis(0), [(1, "Alpha", "ALP"), (2, "Beta", "BET")]),
            (10, millis(0), [(1, "Alpha", "ALP"), (2, "Beta", "BET")]),
            (11, millis(24), [(1, "Alpha", "ALP"), (2, "Beta", "BET")]),
            (12, millis(96), [(1, "Alpha", "ALP")]),
            (13, millis(100), [(1, "Alpha", "ALP"), (2, "Beta", "BET")]),
            (14, millis(120), [(2, "Beta", "BET"), (1, "Alpha", "ALP")]),
        ],
        match_details=[
            (10, at(1), [(0,), (0,)], done(1, state="IN_PROGRESS")),
            (10, at(3), [(2,), (1,)], done(1, 2, 3)),
            (11, at(26), [(1,), (1,)], done(1, 2)),
            (12, at(97), [(1,), (0,)], done(1) + done(2, state="PENDING")),
            (13, at(101), [(1,), (0,)], done(1)),
            (14, at(121), [(0,), (1,)], [(1, "CONCLUDED"), (3, None)]),
        ],
        map_docs=[
            doc(10, 1, 2, team(1, ann(hero("Tracer", eliminations=1.0)))),
            doc(
                10, 1, 4,
                team(1, ann(hero("Tracer", eliminations=2.0, damage=1000.0)),
                     player(103, hero("Mercy", healing=5000.0))),
                team(2, player(102, hero("Rein", damage=0.1)), player(104, hero("Ana", eliminations=10.0)),
                     player(999, hero("Zen", eliminations=9.0)), player(105, hero("Moira", healing=1.0))),
            ),
            doc(
                10, 1, 4,
                team(1, ann(hero("Tracer", eliminations=2.0, damage=1000.0)),
                     player(103, hero("Mercy", healing=5000.0))),
                team(2, player(102, hero("Rein", damage=0.1)), player(104, hero("Ana", eliminations=10.0)),
                     player(999, hero("Zen", eliminations=9.0)), player(105, hero("Moira", healing=1.0))),
            ),
            doc(10, 2, 5, team(1, ann(("Tracer", [("eliminations", 4.0), ("eliminations", 2.0)]))),
                team(2, player(102, hero("Rein", damage=0.2)))),
            doc(11, 1, 30, team(1, ann(hero("Genji", objective_time=12.0))),
                team(2, player(102, hero("Rein", deaths=None), hero("Rein", damage=0.3)))),
            doc(11, 2, 31, team(1, ann(hero("Tracer", eliminations=2.0)))),
            doc(11, 6, 31, team(1, ann(hero("Tracer", eliminations=50.0)))),
            doc(12, 1, 98, team(1, ann(hero("Tracer", eliminations=70.0)))),
            doc(13, 1, 102, team(1, ann(hero("Tracer", eliminations=80.0)))),
        ],
        season_feed=[
            (101, "ann", None, "ALP", 1, 600.0, 1.0, 10.0, 5.0, 0.0, 2000.0, 1.0),
            (102, "BOB", "tank", "BET", 2, 0.0, None, None, None, None, None, None),
        ],
        draft_picks=[("ANN", "Ram"), ("BOB ", "Ram")],
        rosters=[("ann", "Ram"), ("ann", "Ram"), ("bo", "Fox"), ("CY", "Fox")],
    )


def test_completed_maps_are_the_highest_number_unless_pending(spark, league):
    got = dict(rows(jobs.completed_games(spark, league), "matchID", "games"))
    assert got == {10: 3, 11: 2, 12: 0, 13: 1, 14: 3}


def test_schedule_pairs_within_a_match_and_needs_the_calendar(spark, league):
    got = {r.id: r.contest for r in jobs.match_schedule(spark, league).collect()}
    assert got == {10: "Alpha vs. Beta", 11: "Alpha vs. Beta", 12: None, 14: "Beta vs. Alpha"}


def test_manifest_lists_every_completed_map(spark, league):
    got = rows(jobs.map_manifest(spark, league), "matchID", "game")
    assert got == [(10, 1), (10, 2), (10, 3), (11, 1), (11, 2), (14, 1), (14, 2), (14, 3)]


def test_pivot_averages_repeats_and_keeps_unlisted_only_heroes(spark, league):
    got = {
        (r.playerID, r.matchID, r.game, r.hero): (r.eliminations, r.damage, r.healing, r.deaths)
        for r in jobs.hero_stat_pivot(spark, league).collect()
    }
    assert got[(101, 10, 1, "Tracer")] == (2.0, 1000.0, 0.0, 0.0)
    assert got[(101, 10, 2, "Tracer")] == (3.0, 0.0, 0.0, 0.0)
    assert got[(101, 11, 1, "Genji")] == (0.0, 0.0, 0.0, 0.0)
    assert (102, 11, 1, "Rein") in got and got[(102, 11, 1, "Rein")][1] == 0.3
    assert not any(k[1] in (12, 13) or k[2] == 6 for k in got)


def test_facts_use_latest_poll_and_repeat_per_membership(spark, league):
    facts = jobs.hero_facts(spark, league)
    got = rows(facts, "playerID", "matchID", "game", "hero", "teamName")
    assert (101, 10, 1, "Tracer", "Alpha") in got
    assert [g for g in got if g[0] == 103] == [
        (103, 10, 1, "Mercy", "Alpha"), (103, 10, 1, "Mercy", "Beta")
    ]
    assert (104, 10, 1, "Ana", None) in got
    assert not [g for g in got if g[0] in (105, 999)]
    names = {r.name for r in facts.collect()}
    assert names == {"ANN", "BOB", "CY", "DEE"}
    assert facts.count() == facts.distinct().count()


def test_sum_order_ties_keep_both_best_matches(spark, league):
    best = rows(jobs.weekly_best_match(spark, league), "name", "tag", "matchID")
    assert [b for b in best if b[0] == "BOB"] == [("BOB", "S1W1", 10), ("BOB", "S1W1", 11)]


def test_maps_are_match_and_number_pairs(spark, league):
    got = {r.playerID: (r.matches, r.maps) for r in jobs.weekly_activity(spark, league).collect()}
    assert got[101] == (2, 4)
    assert got[102] == (2, 3)


def test_reports_drop_unknown_teams_and_fill_free_agents(spark, league):
    weekly = jobs.weekly_fantasy_report(spark, league).collect()
    assert {r.name for r in weekly} == {"ANN", "BOB", "CY"}
    ann = [r for r in weekly if r.name == "ANN"]
    # Two identical roster lines repeat the row; a missing role is a free agent's.
    assert len(ann) == 2 and {(r.role, r.player, r.fantasyTeam) for r in ann} == {
        ("FreeAgent", "ANN", "Ram")
    }
    bob = [r for r in weekly if r.name == "BOB"]
    # "bo" misses a letter, so BOB is unowned.
    assert {(r.player, r.fantasyTeam, r.role) for r in bob} == {("FreeAgent", "FreeAgent", "tank")}
    cy = [r for r in weekly if r.name == "CY"]
    assert {r.teamName for r in cy} == {"Alpha", "Beta"}


def test_season_scores_match_the_draft_as_written(spark, league):
    got = {r.name: r["Fantasy Team"] for r in jobs.season_scores(spark, league).collect()}
    assert got == {"ANN": "Ram", "BOB": "FreeAgent"}
    bob = [r for r in jobs.season_scores(spark, league).collect() if r.name == "BOB"][0]
    assert bob.points10m is None and bob.role == "tank"


def test_unused_documents_account_for_every_landed_row(spark, league):
    unused = jobs.unused_map_docs(spark, league).collect()
    reasons = {(r.esports_match_id, r.game_number, r.reason): r.copies for r in unused}
    assert reasons[(10, 1, "superseded")] == 1
    assert reasons[(10, 1, "duplicate")] == 1
    assert reasons[(11, 6, "map_not_completed")] == 1
    assert reasons[(12, 1, "map_not_completed")] == 1
    assert reasons[(13, 1, "unknown_match")] == 1
    missing = rows(jobs.missing_map_docs(spark, league), "matchID", "game")
    assert missing == [(10, 3), (14, 1), (14, 2), (14, 3)]


def test_available_players_are_one_owner_and_free_agents(spark, league):
    scored = jobs.season_scores(spark, league)
    assert rows(rep.available_players(scored, "Ram"), "name") == [("ANN",), ("BOB",)]
    assert rows(rep.available_players(scored, "Nobody"), "name") == [("BOB",)]


def test_results_are_independent_of_partitioning(spark, league):
    before = rows(jobs.weekly_fantasy_report(spark, league), "name", "tag", "points")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(jobs.weekly_fantasy_report(spark, league), "name", "tag", "points")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
