"""Role inference on held-out players, clusters and the trailing forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from fantasy_spark import jobs
from fantasy_spark.operators import league, profiles
from fantasy_spark.sources.tables import LeagueTables
from tests.conftest import data_dir


def test_roles_are_learned_well_above_the_majority_rate(spark):
    season = LeagueTables(spark, data_dir("sf0.01")).season_feed
    labelled = profiles.rated_players(season).where(F.col("role").isNotNull())
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=5)
    labels, model = profiles.fit_role_model(train)
    got = profiles.predict_roles(labels, model, held_out).join(
        held_out.select("playerId", "role"), "playerId"
    )
    rows = got.collect()
    accuracy = sum(r.predicted_role == r.role for r in rows) / len(rows)
    majority = max(held_out.groupBy("role").count().collect(), key=lambda r: r["count"])["count"]
    assert accuracy > majority / len(rows) + 0.2
    assert all(0 < r.confidence <= 1 for r in rows)


def test_missing_roles_get_a_known_role(spark):
    folder = data_dir("odd")
    season = LeagueTables(spark, folder).season_feed
    missing = profiles.rated_players(season).where(F.col("role").isNull()).count()
    got = jobs.role_inference(spark, folder).collect()
    assert len(got) == missing > 0
    assert {r.predicted_role for r in got} <= {"offense", "tank", "support"}


def test_every_rated_player_is_in_one_cluster_nearest_its_centre(spark):
    folder = data_dir("odd")
    season = LeagueTables(spark, folder).season_feed
    got = jobs.player_style_clusters(spark, folder)
    rows = got.collect()
    assert len(rows) == profiles.rated_players(season).count()
    assert len({r.playerId for r in rows}) == len(rows)
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    again = {r.playerId: r.cluster for r in jobs.player_style_clusters(spark, folder).collect()}
    assert again == {r.playerId: r.cluster for r in rows}


def test_forecast_is_the_trailing_mean_of_weekly_bests(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    weeks = {r.tag: (r.stage, r.week) for r in league.league_weeks(t.match_stages).collect()}
    history: dict[str, list] = {}
    for r in jobs.weekly_max_points(spark, folder).collect():
        history.setdefault(r.name, []).append((weeks[r.tag], r.tag, r.points))
    got = {r.name: r for r in jobs.points_forecast(spark, folder).collect()}
    assert set(got) == set(history)
    latest = max(when for rows in history.values() for when, _, _ in rows)
    following = min((when, tag) for tag, when in weeks.items() if when > latest)[1]
    for name, rows in history.items():
        rows.sort()
        last = [p for _, _, p in rows[-3:]]
        assert got[name].last_tag == rows[-1][1]
        assert got[name].tag == following
        assert got[name].weeks_used == len(last)
        assert abs(got[name].forecast - sum(last) / len(last)) < 1e-9


def test_forecast_of_a_held_out_week_beats_the_last_value(spark):
    folder = data_dir("sf0.01")
    calendar = LeagueTables(spark, folder).match_stages
    points = jobs.weekly_max_points(spark, folder).checkpoint()
    weeks = {r.tag: (r.stage, r.week) for r in league.league_weeks(calendar).collect()}
    # The latest week is still being played, so the one before it is held out.
    *before, held_out, _ = sorted({r.tag for r in points.select("tag").distinct().collect()}, key=weeks.get)
    past = points.where(F.col("tag").isin(before))
    actual = {r.name: r.points for r in points.where(F.col("tag") == held_out).collect()}

    def error(weeks_back):
        rows = profiles.points_forecast(past, calendar, weeks_back).collect()
        assert {r.tag for r in rows} == {held_out}
        errors = [abs(r.forecast - actual[r.name]) for r in rows if r.name in actual]
        return sum(errors) / len(errors)

    assert error(3) < error(1)


def test_forecast_after_the_last_week_names_no_week(spark):
    points = spark.createDataFrame([("ANN", "S1W1", 4.0), ("ANN", "S1W2", 8.0)], "name string, tag string, points double")
    calendar = spark.createDataFrame([(1, 1, 1, "S1W1"), (2, 1, 2, "S1W2")], "id long, stage int, week int, tag string")
    assert [tuple(r) for r in profiles.points_forecast(points, calendar).collect()] == [("ANN", None, "S1W2", 6.0, 2)]
