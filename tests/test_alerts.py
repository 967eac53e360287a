"""Alerts for missing documents, over landings that arrive in several runs."""

from __future__ import annotations
from fantasy_spark.streaming.streams import stream_completed_facts
from fantasy_spark.sources.schemas import MAP_DOCS, MATCH_DETAILS
from tests.league_builder import at, doc, done, hero, millis, player, standard_teams, team, write_league

SIDES = [(1, "Alpha", "ALP"), (2, "Beta", "BET")]


def land(spark, folder: str, docs: list[tuple], details: list[tuple]) -> None:
    spark.createDataFrame(docs, MAP_DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/docs")
    spark.createDataFrame(details, MATCH_DETAILS).coalesce(1).write.mode("append").parquet(f"{folder}/details")


def test_facts_wait_for_the_side_that_lands_last(spark, tmp_path):
    league = write_league(spark, **standard_teams(), player_feed=[(7, "Ann", [((1,),)])], match_feed=[(m, millis(0), SIDES) for m in (10, 11)])
    folder = str(tmp_path)

    def facts() -> list[tuple]:
        rows = stream_completed_facts(spark, league, f"{folder}/docs", f"{folder}/details", f"{folder}/run")
        return sorted((r.matchID, r.game, r.points, r.as_of) for r in rows.collect())

    def ann(points: float):
        return team(1, player(7, hero("Tracer", eliminations=2 * points)))

    def time(hours: float):
        return at(hours).replace(tzinfo=None)

    land(spark, folder, [doc(10, 1, 2, ann(1.0))], [(11, at(5), [], done(1))])
    assert facts() == []
    land(spark, folder, [doc(11, 1, 4, ann(2.0))], [(10, at(3), [], done(1))])
    assert facts() == [(10, 1, 1.0, time(3)), (11, 1, 2.0, time(5))]
    # An older document changes nothing; a pending map withdraws its match.
    land(spark, folder, [doc(10, 1, 1, ann(9.0))], [(11, at(6), [], done(1) + done(2, state="PENDING"))])
    assert facts() == [(10, 1, 1.0, time(3))]
