"""Stores merged batch by batch, streams restarted from their checkpoints, and
week-partition rewrites end where a full recompute ends."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fantasy_spark import jobs
from fantasy_spark.operators import documents as docs
from fantasy_spark.operators import schedule as sched
from fantasy_spark.plans import incremental
from fantasy_spark.plans.store import StoredTable
from fantasy_spark.sources.tables import LeagueTables
from fantasy_spark.streaming import streams
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="incremental-")


def side_inputs(t: LeagueTables):
    schedule = sched.match_schedule(t.match_feed, t.match_details, t.match_stages)
    manifest = sched.map_manifest(sched.played_matches(schedule))
    return manifest, docs.fact_players(t.player_feed, t.team_feed)


def test_fact_store_merges_batches_in_any_order_with_replays(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    manifest, players = side_inputs(t)
    batches = t.map_docs.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    store = incremental.HeroFactStore(spark, scratch())
    for i in [2, 0, 3, 2, 1, 0]:
        store.merge(batches[i])
    # A batch of only superseded polls changes nothing.
    latest = t.map_docs.groupBy("esports_match_id", "game_number").agg(
        F.max("fetched_at").alias("m")
    )
    older = t.map_docs.join(latest, ["esports_match_id", "game_number"]).where(
        F.col("fetched_at") < F.col("m")
    ).drop("m")
    assert store.merge(older) == 0
    assert_same_rows(spark_rows(store.read(manifest, players)), spark_rows(jobs.hero_facts(spark, folder)))


def test_fact_store_rewrites_only_the_changed_match_bucket(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    manifest, players = side_inputs(t)
    root = scratch()
    store = incremental.HeroFactStore(spark, root, buckets=4)
    store.merge(t.map_docs)
    facts_dir = f"{root}/stats/table"

    def stamps():
        return {
            base: max(os.path.getmtime(f"{base}/{f}") for f in names)
            for base, _, names in os.walk(facts_dir)
            if "bucket=" in base and names
        }

    before = stamps()
    one_map = docs.current_docs(t.map_docs).join(manifest, ["matchID", "game"]).orderBy(
        "matchID", "game"
    ).first()
    # A made-up newer poll of one completed map, one hour after its latest.
    newer = t.map_docs.where(
        (F.col("esports_match_id") == one_map.matchID) & (F.col("game_number") == one_map.game)
        & (F.col("fetched_at") == one_map.fetched_at)
    ).limit(1).withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 HOUR"))
    assert store.merge(newer) == 1
    after = stamps()
    changed = [p for p in after if after[p] != before.get(p)]
    assert len(changed) == 1
    assert_same_rows(spark_rows(store.read(manifest, players)), spark_rows(jobs.hero_facts(spark, folder)))


def test_schedule_and_team_changes_reach_facts_without_new_polls(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    manifest, players = side_inputs(t)
    store = incremental.HeroFactStore(spark, scratch())
    store.merge(t.map_docs)
    weeks = incremental.week_tags(manifest)
    # Made-up schedules: one week not concluded yet, or moved to another week.
    pending = manifest.where(F.col("tag") != weeks[0])
    moved = manifest.withColumn("tag", F.when(F.col("tag") == weeks[0], weeks[1]).otherwise(F.col("tag")))
    # Made-up transfer: every player of one team now plays for a new one.
    team = players.where("teamID is not null").agg(F.min("teamID")).first()[0]
    traded = players.withColumn("teamName", F.when(F.col("teamID") == team, "New Team").otherwise(F.col("teamName")))
    for schedule, dimension in ((pending, players), (manifest, players), (moved, players), (manifest, traded)):
        wide = docs.hero_stat_pivot(docs.hero_stat_lines(docs.completed_docs(t.map_docs, schedule)))
        expected = docs.score_facts(wide, dimension)
        assert_same_rows(spark_rows(store.read(schedule, dimension)), spark_rows(expected))


def test_weekly_tables_survive_a_stop_after_each_write(spark, monkeypatch):
    folder = data_dir("odd")
    landing = f"{folder}/map_docs.parquet"
    expected = spark_rows(jobs.weekly_best_match(spark, folder)), spark_rows(jobs.owner_weekly_points(spark, folder))
    for name in ("weekly_best", "owner_points", "weeks"):
        root = scratch()
        replace = StoredTable.replace

        def stopped(table, df, partitions=None, name=name, replace=replace):
            if table.root.endswith(name):
                raise InterruptedError(name)
            replace(table, df, partitions)

        live = streams.LiveLeague(spark, folder, root)
        live.facts.merge(LeagueTables(spark, folder).map_docs)
        monkeypatch.setattr(StoredTable, "replace", stopped)
        with pytest.raises(InterruptedError):
            live.refresh()
        monkeypatch.setattr(StoredTable, "replace", replace)
        assert_same_rows(spark_rows(streams.stream_weekly_best(spark, folder, landing, root)), expected[0])
        assert_same_rows(spark_rows(live.owners.read()), expected[1])
        assert live.refresh() == []


def test_status_store_keeps_the_latest_poll(spark):
    folder = data_dir("odd")
    details = LeagueTables(spark, folder).match_details
    parts = details.randomSplit([1.0, 1.0, 1.0], seed=3)
    store = incremental.MatchStatusStore(spark, scratch())
    for i in [1, 2, 0]:
        store.merge(parts[i])
    before = spark_rows(store.read())
    assert not store.merge(parts[1])
    assert_same_rows(spark_rows(store.read()), before)
    expected = jobs.completed_games(spark, folder)
    assert_same_rows(spark_rows(store.read().select("matchID", "games")), spark_rows(expected))


def test_replacing_partitions_keeps_the_others(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("p", T.StringType())])
    table = StoredTable(spark, scratch(), schema, "p", key="k")
    assert table.read().collect() == []
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    # The new content may be read from the table itself.
    table.replace(table.read().where("p = 'a'").withColumn("k", F.col("k") + 10))
    assert sorted(tuple(r) for r in table.read().collect()) == [(2, "b"), (11, "a")]
    # Emptying a partition leaves a marker that reads as no rows.
    table.replace(spark.createDataFrame([], schema), ["b"])
    assert [tuple(r) for r in table.read().collect()] == [(11, "a")]


def test_table_without_partitions_is_replaced_whole(spark):
    schema = T.StructType([T.StructField("k", T.LongType())])
    table = StoredTable(spark, scratch(), schema)
    for k in range(3):
        table.replace(table.read().limit(0).unionByName(spark.createDataFrame([(k,)], schema)))
    assert [r.k for r in table.read().collect()] == [2]


def test_merging_the_sources_again_restores_lost_buckets(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    manifest, players = side_inputs(t)
    store = incremental.HeroFactStore(spark, scratch(), buckets=4)
    store.merge(t.map_docs)
    expected = spark_rows(store.read(manifest, players))
    # What a stop between Spark's removal and renaming of a folder would leave.
    for table, bucket in ((store.stats, 0), (store.stats, 1), (store.maps, 1), (store.maps, 2)):
        table.replace(spark.createDataFrame([], table.schema), [bucket])
    assert len(spark_rows(store.read(manifest, players))) < len(expected)
    store.merge(t.map_docs, again=True)
    assert_same_rows(spark_rows(store.read(manifest, players)), expected)


def test_weekly_partition_refresh_rewrites_only_touched_weeks(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    manifest, players = side_inputs(t)
    since = incremental.recent_landings(t.map_docs, days=3)
    root = scratch()
    result = incremental.weekly_partition_refresh(spark, t.map_docs, manifest, players, since, root)
    assert_same_rows(spark_rows(result), spark_rows(jobs.hero_facts(spark, folder)))
    touched = {r.tag for r in incremental.touched_weeks(t.map_docs, manifest, since).collect()}
    facts_dir = f"{root}/facts/table"
    written = {}
    for d in os.listdir(facts_dir):
        if d.startswith("tag="):
            times = [
                os.path.getmtime(f"{base}/{f}")
                for base, _, names in os.walk(f"{facts_dir}/{d}")
                for f in names
            ]
            written[d[4:]] = min(times)
    untouched = set(written) - touched
    assert touched and untouched
    assert max(written[w] for w in untouched) < min(written[w] for w in touched)


def test_stream_restarts_without_loss_or_double_counting(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    landing = f"{scratch()}/landing"
    parts = t.map_docs.randomSplit([1.0, 1.0, 1.0], seed=11)
    parts[0].write.parquet(landing, mode="append")
    root = scratch()
    streams.stream_hero_facts(spark, folder, landing, root)
    parts[2].write.parquet(landing, mode="append")
    parts[1].write.parquet(landing, mode="append")
    # The first batch is delivered again after the stop.
    parts[0].write.parquet(landing, mode="append")
    result = streams.stream_hero_facts(spark, folder, landing, root)
    assert_same_rows(spark_rows(result), spark_rows(jobs.hero_facts(spark, folder)))
    again = streams.stream_hero_facts(spark, folder, landing, root)
    assert_same_rows(spark_rows(again), spark_rows(result))


def test_weekly_best_stream_drops_a_match_a_newer_poll_lowers(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    landing = f"{scratch()}/landing"
    root = scratch()
    # Made-up early polls with inflated damage land first; the real polls,
    # which are later for every map they share, follow.
    latest = t.map_docs.groupBy("esports_match_id", "game_number").agg(
        F.min("fetched_at").alias("first")
    )
    inflated = (
        t.map_docs.join(latest, ["esports_match_id", "game_number"])
        .where(F.col("fetched_at") == F.col("first"))
        .withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY"))
        .withColumn(
            "teams",
            F.transform("teams", lambda tm: tm.withField(
                "players", F.transform(tm["players"], lambda p: p.withField(
                    "heroes", F.transform(p["heroes"], lambda h: h.withField(
                        "stats", F.transform(h["stats"], lambda s: s.withField(
                            "value", F.when(s["name"] == "damage", s["value"] * 100).otherwise(s["value"])
                        ))
                    ))
                ))
            )),
        )
        .drop("first")
    )
    inflated.write.parquet(landing, mode="append")
    streams.stream_weekly_best(spark, folder, landing, root)
    t.map_docs.write.parquet(landing, mode="append")
    best = streams.stream_weekly_best(spark, folder, landing, root)
    assert_same_rows(spark_rows(best), spark_rows(jobs.weekly_best_match(spark, folder)))


def test_watermarked_stream_drops_polls_behind_the_watermark(spark):
    folder = data_dir("odd")
    t = LeagueTables(spark, folder)
    manifest, _ = side_inputs(t)
    maps = [
        (r.matchID, r.game)
        for r in docs.current_docs(t.map_docs).join(manifest, ["matchID", "game"])
        .select("matchID", "game").orderBy("matchID", "game").collect()
    ]
    late_map = maps[0]
    is_late = (F.col("esports_match_id") == late_map[0]) & (F.col("game_number") == late_map[1])
    landing, root = f"{scratch()}/landing", scratch()
    t.map_docs.where(~is_late).write.parquet(landing, mode="append")
    streams.stream_watermarked_facts(spark, folder, landing, root, delay="6 hours")
    # A re-delivered poll lands in between, so the late polls meet a watermark
    # set by an earlier micro-batch.
    t.map_docs.where(~is_late).limit(1).write.parquet(landing, mode="append")
    streams.stream_watermarked_facts(spark, folder, landing, root, delay="6 hours")
    # The map's polls, moved far behind every landing seen so far, arrive last.
    t.map_docs.where(is_late).withColumn(
        "fetched_at", F.col("fetched_at") - F.expr("INTERVAL 400 DAYS")
    ).write.parquet(landing, mode="append")
    facts = streams.stream_watermarked_facts(spark, folder, landing, root, delay="6 hours")
    keys = {(r.matchID, r.game) for r in facts.select("matchID", "game").distinct().collect()}
    expected = {
        (r.matchID, r.game) for r in jobs.hero_facts(spark, folder).select("matchID", "game").distinct().collect()
    }
    assert late_map not in keys
    assert keys == expected - {late_map}
