"""Approximate summaries against exact counts, file sources and sinks round
trips, and plan shape checks."""

from __future__ import annotations

import json
import math
import tempfile

import pytest
from pyspark.sql import types as T

from fantasy_spark import jobs
from fantasy_spark.operators import documents as docs
from fantasy_spark.operators import league
from fantasy_spark.sources.tables import LeagueTables
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_players_are_close_to_exact(spark, folder):
    path = data_dir(folder)
    est = {(r.hero, r.tag): r.players_est for r in jobs.approx_players_by_hero_week(spark, path).collect()}
    exact = {(r.hero, r.tag): r.players for r in jobs.hero_usage_by_week(spark, path).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_input_values_near_the_rank(spark, folder):
    path = data_dir(folder)
    t = LeagueTables(spark, path)
    best = jobs.weekly_best_match(spark, path)
    rows = league.with_role(best, t.season_feed)
    values: dict[tuple, list[float]] = {}
    for r in rows.collect():
        values.setdefault((r.role, r.tag), []).append(r.points)
    for r in jobs.approx_weekly_points_quantiles(spark, path).collect():
        pts = sorted(values[(r.role, r.tag)])
        assert r.n == len(pts)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, v in enumerate(pts) if v == got]
            slack = max(1, 0.01 * r.n)
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_without_cartesian_products(spark):
    folder = data_dir("sf0.01")
    for job in [jobs.weekly_fantasy_report, jobs.hero_detail_report, jobs.season_summary_report,
                jobs.owner_standings, jobs.team_week_summary, jobs.feed_gaps]:
        text = plan_text(job(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def read_schemas(df) -> dict[str, str]:
    """Each scanned table of a plan with the columns it reads."""
    out = {}
    for line in plan_text(df).splitlines():
        if "ReadSchema" in line and ".parquet" in line:
            table = line.split(".parquet")[0].rsplit("/", 1)[-1]
            out[table] = line.split("ReadSchema: ")[-1].strip()
    return out


def test_scans_read_only_needed_columns(spark):
    folder = data_dir("sf0.01")
    scans = read_schemas(jobs.season_scores(spark, folder).select("name", "totalPoints"))
    assert scans["draft_picks"] == "struct<player:string>"
    assert "deaths_avg_per_10m" not in scans["season_feed"]
    scans = read_schemas(jobs.late_map_docs(spark, folder))
    assert "teams" not in scans["map_docs"]
    assert "competitors" not in scans["match_feed"]


def test_facts_need_one_exchange_of_documents(spark):
    folder = data_dir("sf0.01")
    t = LeagueTables(spark, folder)
    facts = docs.hero_facts(
        t.map_docs, t.match_feed, t.match_details, t.match_stages, t.player_feed, t.team_feed
    )
    text = plan_text(facts)
    # The documents are hashed by map once; the pivot reuses that partitioning.
    assert text.count("hashpartitioning(esports_match_id") == 1


def test_feed_gaps_read_no_stats(spark):
    scans = read_schemas(jobs.feed_gaps(spark, data_dir("sf0.01")))
    assert "esports_player_id" in scans["map_docs"] and "stats" not in scans["map_docs"]
