"""Stores write landed documents once, and facts from two streams hold each fact once."""

from __future__ import annotations

from pyspark.sql import functions as F

from fantasy_spark.plans.incremental import HeroFactStore
from fantasy_spark.plans.storage import run_dir
from fantasy_spark.streaming.streams import stream_completed_facts
from tests.league_builder import at, doc, done, hero, player, standard_teams, team, write_league
from tests.test_lean_documents import document


def test_a_merge_stages_no_documents(spark, monkeypatch):
    staged = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: staged.append(df.columns) or checkpoint(df, *args))
    store = HeroFactStore(spark, run_dir(spark, "first_merge"))
    store.merge(document(spark, {"ana": [("damage", 2.0)]}))
    assert staged == [["matchID", "game", "fetched_at"]]
    assert [r.damage for r in store.stats.read().collect()] == [2.0]


def test_a_match_of_two_weeks_has_each_fact_once_a_week(spark):
    # A made-up league whose calendar lists match 10 in two weeks.
    tables = standard_teams()
    tables["match_stages"] = [(10, 1, 1, "S1W1"), (10, 1, 2, "S1W2")]
    folder = write_league(
        spark,
        **tables,
        match_feed=[(10, 0, [(1, "Alpha", "ALP"), (2, "Beta", "BET")])],
        match_details=[(10, at(2), [], done(1))],
        player_feed=[(7, "Zed", [((1,),)])],
        map_docs=[doc(10, 1, 1, team(1, player(7, hero("ana", damage=2.0))))],
    )
    facts = stream_completed_facts(
        spark, folder, f"{folder}/map_docs.parquet", f"{folder}/match_details.parquet", run_dir(spark, "two_weeks")
    )
    rows = facts.select("tag", "damage", F.unix_seconds("as_of").alias("as_of")).collect()
    assert sorted(tuple(r) for r in rows) == [(week, 2.0, int(at(2).timestamp())) for week in ("S1W1", "S1W2")]
