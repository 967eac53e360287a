"""Team ratings in rounds equal a sequential fold over the schedule."""

from __future__ import annotations

import random

import pytest

from fantasy_spark import jobs
from fantasy_spark.operators import league
from fantasy_spark.operators import schedule as sched
from fantasy_spark.plans import ratings
from fantasy_spark.sources.tables import LeagueTables
from tests.conftest import data_dir


def sequential_elo(matches):
    """The plain fold: every match in order updates both teams."""
    strength, played = {}, {}
    for _, _, a, b, sa, sb in sorted(matches, key=lambda m: (m[1] is None, m[1] or 0, m[0])):
        ra, rb = strength.get(a, 1500.0), strength.get(b, 1500.0)
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        s = 1.0 if sa > sb else 0.0 if sa < sb else 0.5
        if a != b:
            strength[a], strength[b] = ra + 32.0 * (s - ea), rb - 32.0 * (s - ea)
        else:
            strength[a] = ra
        for team in {a, b}:
            played[team] = played.get(team, 0) + 1
    return {t: (strength[t], played[t]) for t in strength}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rounds_equal_the_sequential_fold(spark, folder):
    path = data_dir(folder)
    t = LeagueTables(spark, path)
    schedule = sched.schedule_with_competitors(t.match_feed, t.match_details, t.match_stages)
    decided = league.decided_results(league.match_results(schedule)).join(
        schedule.select("id", "startDate"), "id"
    )
    matches = [
        (r.id, r.startDate, r.team1_id, r.team2_id, r.score1, r.score2)
        for r in decided.collect()
    ]
    expected = sequential_elo(matches)
    got = {r.team_id: (r.rating, r.matches) for r in jobs.team_elo_ratings(spark, path).collect()}
    assert set(got) == set(expected)
    for team, (rating, played) in expected.items():
        assert got[team][1] == played
        assert got[team][0] == pytest.approx(rating, rel=1e-12)


def test_a_chain_longer_than_one_plan_and_a_team_that_meets_itself(spark, tmp_path):
    # Made-up results: three teams in turn, one match without a start, one team against itself.
    rng = random.Random(5)
    matches = [(i, 1000 + i // 2, *rng.sample([1, 2, 3], 2), rng.randint(0, 3), rng.randint(0, 3)) for i in range(40)]
    matches += [(40, None, 1, 2, 3, 0), (41, 1005, 2, 2, 1, 2), (42, 1, 9, 9, 2, 0)]
    rows = spark.createDataFrame(matches, "id long, startDate long, team1_id long, team2_id long, score1 int, score2 int")
    got = ratings.team_elo_ratings(spark, rows.drop("startDate"), rows.select("id", "startDate"), str(tmp_path / "elo"))
    expected = sequential_elo(matches)
    assert {r.team_id: (pytest.approx(r.rating, rel=1e-12), r.matches) for r in got.collect()} == expected


def test_no_results_give_no_ratings(spark, tmp_path):
    rows = spark.createDataFrame([], "id long, startDate long, team1_id long, team2_id long, score1 int, score2 int")
    assert ratings.team_elo_ratings(spark, rows.drop("startDate"), rows, str(tmp_path / "elo")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_equals_a_fold_over_its_own_matches(spark, folder):
    path = data_dir(folder)
    t = LeagueTables(spark, path)
    schedule = sched.schedule_with_competitors(t.match_feed, t.match_details, t.match_stages)
    decided = league.decided_results(league.match_results(schedule)).join(schedule.select("id", "startDate", "stage"), "id")
    stages = {}
    for r in decided.where("team1_id != team2_id").collect():
        stages.setdefault(r.stage, []).append((r.id, r.startDate, r.team1_id, r.team2_id, r.score1, r.score2))
    expected = {(s, team): won for s, matches in stages.items() for team, won in sequential_elo(matches).items()}
    got = {(r.stage, r.team_id): (pytest.approx(r.rating, rel=1e-12), r.matches) for r in jobs.team_elo_ratings_by_stage(spark, path).collect()}
    assert expected and got == expected


def test_odds_of_matches_still_to_be_played(spark):
    # Made-up schedule: one playable match each way round, an unrated team, and matches that do not count.
    side = "struct<id: long>"
    schedule = spark.createDataFrame(
        [
            (1, "S1W1", None, 0, (7,), (8,)),
            (2, "S1W2", None, 0, (8,), (7,)),
            (3, "S1W2", None, 0, (7,), (9,)),
            (4, "S1W2", None, 3, (7,), (8,)),
            (5, "S1W2", None, 0, (7,), (7,)),
            (6, "S1W2", None, 0, (7,), None),
            (7, "S1W2", None, 0, (None,), (8,)),
        ],
        f"id long, tag string, date timestamp, games int, c1 {side}, c2 {side}",
    )
    rated = spark.createDataFrame([(7, 1700.0, 3), (8, 1300.0, 3)], "team_id long, rating double, matches long")
    got = {r.id: (r.rating1, r.rating2, r.expected1) for r in ratings.upcoming_match_odds(schedule, rated).collect()}
    assert got == {
        1: (1700.0, 1300.0, pytest.approx(10 / 11)),
        2: (1300.0, 1700.0, pytest.approx(1 / 11)),
        3: (1700.0, 1500.0, pytest.approx(1 / (1 + 10**-0.5))),
    }
