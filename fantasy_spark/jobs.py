"""Ready-to-run league jobs: each reads the sources from a folder of Parquet
tables and returns one result DataFrame.

Every function takes ``(spark, folder)``; the folder holds ``map_docs``,
``match_details``, ``match_feed``, ``team_feed``, ``player_feed``,
``season_feed``, ``draft_picks``, ``rosters`` and ``match_stages``.  Results are
lazy unless the job's purpose is to write something.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fantasy_spark.operators import documents as docs
from fantasy_spark.operators import history
from fantasy_spark.operators import league
from fantasy_spark.operators import matchups
from fantasy_spark.operators import name_repairs
from fantasy_spark.operators import participation as part
from fantasy_spark.operators import profiles
from fantasy_spark.operators import quality
from fantasy_spark.operators import reports as rep
from fantasy_spark.operators import schedule as sched
from fantasy_spark.operators import scoring as score
from fantasy_spark.operators import similar_players as similar
from fantasy_spark.operators import versions
from fantasy_spark.plans import incremental, ratings, refresh
from fantasy_spark.plans.storage import report_path, run_dir, shared_dir
from fantasy_spark.sources import files
from fantasy_spark.sources.tables import LeagueTables
from fantasy_spark.streaming import alerts, streams


def _tables(spark: SparkSession, folder: str) -> LeagueTables:
    return LeagueTables(spark, folder)


def _schedule(t: LeagueTables) -> DataFrame:
    return sched.match_schedule(t.match_feed, t.match_details, t.match_stages)


def _manifest(t: LeagueTables) -> DataFrame:
    return sched.map_manifest(sched.played_matches(_schedule(t)))


def _facts(t: LeagueTables) -> DataFrame:
    return docs.hero_facts(
        t.map_docs, t.match_feed, t.match_details, t.match_stages, t.player_feed, t.team_feed
    )


def _stored_facts(t: LeagueTables) -> DataFrame:
    """Hero facts written once, for reports that read them several times."""
    path = f"{run_dir(t.spark, 'report_facts')}/hero_facts"
    _facts(t).write.parquet(path)
    return t.spark.read.parquet(path)


def _totals(t: LeagueTables) -> DataFrame:
    return score.match_totals(_facts(t))


# Schedule and dimensions.


def match_competitors(spark: SparkSession, folder: str) -> DataFrame:
    return sched.match_competitors(_tables(spark, folder).match_feed)


def match_contest_labels(spark: SparkSession, folder: str) -> DataFrame:
    return sched.match_contest_labels(_tables(spark, folder).match_feed)


def match_ids(spark: SparkSession, folder: str) -> DataFrame:
    return sched.match_ids(_tables(spark, folder).match_feed)


def team_directory(spark: SparkSession, folder: str) -> DataFrame:
    return sched.team_directory(_tables(spark, folder).team_feed)


def player_team_memberships(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sched.player_team_memberships(t.player_feed, t.team_feed)


def match_scores(spark: SparkSession, folder: str) -> DataFrame:
    return sched.match_scores(_tables(spark, folder).match_details)


def match_games(spark: SparkSession, folder: str) -> DataFrame:
    return sched.match_games(_tables(spark, folder).match_details)


def completed_games(spark: SparkSession, folder: str) -> DataFrame:
    return sched.completed_games(_tables(spark, folder).match_details)


def match_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the schedule in order of match id in a new folder of this run and reads it."""
    path = f"{run_dir(spark, 'schedule')}/match_schedule"
    sched.sort_matches(_schedule(_tables(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


def played_matches(spark: SparkSession, folder: str) -> DataFrame:
    return sched.played_matches(_schedule(_tables(spark, folder)))


def map_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return _manifest(_tables(spark, folder))


# Map documents and facts.


def latest_map_docs(spark: SparkSession, folder: str) -> DataFrame:
    return docs.latest_map_docs(_tables(spark, folder).map_docs)


def hero_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    lines = docs.hero_stat_lines(docs.completed_docs(t.map_docs, _manifest(t)))
    return lines.select(*docs.LINE_COLUMNS)


def hero_stat_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    lines = docs.hero_stat_lines(docs.completed_docs(t.map_docs, _manifest(t), docs.SCORED_STATS))
    return docs.hero_stat_pivot(lines.select(*docs.LINE_COLUMNS))


# Scoring.


def match_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(_tables(spark, folder))


def weekly_max_points(spark: SparkSession, folder: str) -> DataFrame:
    return score.weekly_max_points(_totals(_tables(spark, folder)))


def weekly_best_match(spark: SparkSession, folder: str) -> DataFrame:
    return score.weekly_best_match(_totals(_tables(spark, folder)))


def hero_week_points(spark: SparkSession, folder: str) -> DataFrame:
    return score.hero_week_points(_facts(_tables(spark, folder)))


def weekly_main_hero(spark: SparkSession, folder: str) -> DataFrame:
    return score.weekly_main_hero(score.hero_week_points(_facts(_tables(spark, folder))))


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    return score.season_totals(score.weekly_best_match(_totals(_tables(spark, folder))))


# Participation.


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return part.weekly_activity(_facts(_tables(spark, folder)))


def hero_fact_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every hero fact with the matches and maps its player played in that week."""
    facts = _stored_facts(_tables(spark, folder))
    return part.attach_weekly_activity(facts, part.weekly_activity(facts))


def player_participation(spark: SparkSession, folder: str) -> DataFrame:
    return part.player_participation(_facts(_tables(spark, folder)))


def team_participation(spark: SparkSession, folder: str) -> DataFrame:
    return part.team_participation(_facts(_tables(spark, folder)))


def team_participation_by_abbrev(spark: SparkSession, folder: str) -> DataFrame:
    return part.team_participation_by_abbrev(_facts(_tables(spark, folder)))


def match_play_share(spark: SparkSession, folder: str) -> DataFrame:
    return part.match_play_share(_facts(_tables(spark, folder)))


def weekly_play_share(spark: SparkSession, folder: str) -> DataFrame:
    return part.weekly_play_share(part.match_play_share(_facts(_tables(spark, folder))))


def season_play_share(spark: SparkSession, folder: str) -> DataFrame:
    return part.season_play_share(_facts(_tables(spark, folder)))


# Reports.


def _written(report: DataFrame, name: str) -> DataFrame:
    """Writes a report as CSV in place of the one before; returns its rows, computed once."""
    shared_dir(report.sparkSession)
    rows = report.checkpoint()
    files.write_report(rows, report_path(report.sparkSession, name))
    return rows


def season_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rep.season_scores(t.season_feed, t.draft_picks)


def available_players(spark: SparkSession, folder: str, owner: str | None = None) -> DataFrame:
    """One owner's drafted players and all free agents; by default those of the first owner by name."""
    t = _tables(spark, folder)
    owner = owner or t.draft_picks.agg(F.min("fantasy_team")).first()[0]
    return rep.available_players(rep.season_scores(t.season_feed, t.draft_picks), owner)


def weekly_fantasy_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _written(rep.weekly_fantasy_report(_stored_facts(t), _schedule(t), t.season_feed, t.rosters), "weekly_fantasy_report")


def season_fantasy_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _written(rep.season_fantasy_report(_stored_facts(t), t.season_feed, t.rosters), "season_fantasy_report")


def hero_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _written(rep.hero_detail_report(_stored_facts(t), _schedule(t), t.season_feed, t.rosters), "hero_detail_report")


def season_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _written(rep.season_summary_report(t.season_feed, _facts(t), t.rosters), "season_summary_report")


# Data quality.


def unused_map_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines unused map documents: writes them with their reason to a
    table of their own and returns that table."""
    t = _tables(spark, folder)
    path = f"{run_dir(spark, 'quarantine')}/unused_map_docs"
    quality.unused_map_docs(t.map_docs, _schedule(t)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def missing_map_docs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.missing_map_docs(t.map_docs, _manifest(t))


def late_map_docs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.late_map_docs(t.map_docs, t.match_feed)


def unmatched_owner_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.unmatched_owner_names(t.draft_picks, t.rosters, t.season_feed)


def owner_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.owner_conflicts(t.draft_picks, t.rosters)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.feed_gaps(t.map_doc_players, t.match_feed, t.match_stages, t.player_feed, t.team_feed)


# League analytics.


def _best(t: LeagueTables) -> DataFrame:
    return score.weekly_best_match(_totals(t))


def _results(t: LeagueTables) -> DataFrame:
    return league.match_results(
        sched.schedule_with_competitors(t.match_feed, t.match_details, t.match_stages)
    )


def owner_weekly_points(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.owner_weekly_points(_best(t), t.rosters)


def owner_standings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.owner_standings(league.owner_weekly_points(_best(t), t.rosters))


def free_agent_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.free_agent_leaderboard(rep.season_scores(t.season_feed, t.draft_picks))


def role_weekly_leaders(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.role_weekly_leaders(_best(t), t.season_feed)


def hero_usage_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return league.hero_usage_by_week(_facts(_tables(spark, folder)))


def player_form_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.player_form_trend(score.weekly_max_points(_totals(t)), t.match_stages)


def team_week_summary(spark: SparkSession, folder: str) -> DataFrame:
    return league.team_week_summary(_facts(_tables(spark, folder)))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return _results(_tables(spark, folder))


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    return league.team_standings(_results(_tables(spark, folder)))


def team_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return league.team_head_to_head(_results(_tables(spark, folder)))


def week_spans(spark: SparkSession, folder: str) -> DataFrame:
    return league.week_spans(_schedule(_tables(spark, folder)))


def feed_vs_facts_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    lines = docs.hero_stat_lines(docs.completed_docs(t.map_docs, _manifest(t), ["eliminations", "time_played"]))
    return league.feed_vs_facts_rates(lines, t.season_feed)


def roster_owner_points(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.roster_owner_points(t.season_feed, t.rosters)


def player_hero_shares(spark: SparkSession, folder: str) -> DataFrame:
    return league.player_hero_shares(_facts(_tables(spark, folder)))


def approx_players_by_hero_week(spark: SparkSession, folder: str) -> DataFrame:
    return league.approx_players_by_hero_week(_facts(_tables(spark, folder)))


def approx_weekly_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return league.approx_weekly_points_quantiles(_best(t), t.season_feed)


def points_conceded(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return matchups.points_conceded(_facts(t), _results(t), t.season_feed)


def owner_name_repairs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return name_repairs.owner_name_repairs(t.draft_picks, t.rosters, t.season_feed)


# Earlier states of the league.


def daily_run_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.daily_run_history(t.map_docs, t.match_feed, t.match_details, t.match_stages, t.player_feed)


def score_corrections(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    t = _tables(spark, folder)
    return history.score_corrections(t.map_docs, t.match_feed, _manifest(t), _players(t), hours)


def landing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.landing_sessions(t.map_docs, t.match_details)


def map_doc_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores one row per change of each map's document and returns the stored table."""
    path = f"{run_dir(spark, 'map_doc_history')}/map_docs"
    versions.map_doc_history(_tables(spark, folder).map_docs).write.parquet(path)
    return spark.read.parquet(path)


# Stored tables and full refreshes.


def hero_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Computes hero facts, stores them as a table partitioned by league week
    and returns the stored table."""
    path = f"{run_dir(spark, 'hero_facts')}/hero_facts"
    return refresh.store_facts(_facts(_tables(spark, folder)), path)


def league_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.league_refresh(spark, folder, run_dir(spark, "league_refresh"))


def report_exports(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.report_exports(spark, folder, run_dir(spark, "report_exports"))


# Incremental maintenance.  Given the ``root`` of an earlier run, a job goes on from there.


def _players(t: LeagueTables) -> DataFrame:
    return docs.fact_players(t.player_feed, t.team_feed)


def touched_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks touched by documents landed in the three days before the latest landing."""
    t = _tables(spark, folder)
    return incremental.touched_weeks(
        t.map_docs, _manifest(t), incremental.recent_landings(t.map_docs)
    )


def weekly_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the weeks touched in the three days before the latest landing."""
    shared_dir(spark)
    t = _tables(spark, folder)
    return incremental.weekly_partition_refresh(
        spark, t.map_docs, _manifest(t), _players(t), incremental.recent_landings(t.map_docs),
        run_dir(spark, "weekly_facts"),
    )


def upsert_hero_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merges all landed documents into a fact store, replays them, and
    returns the stored facts."""
    shared_dir(spark)
    t = _tables(spark, folder)
    store = incremental.HeroFactStore(spark, root or run_dir(spark, "fact_store"))
    for _ in range(2):
        store.merge(t.map_docs)
    return store.read(_manifest(t), _players(t))


def refresh_match_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merges all detail polls into a status store, replays them, and
    returns the stored table."""
    shared_dir(spark)
    store = incremental.MatchStatusStore(spark, root or run_dir(spark, "match_status"))
    details = _tables(spark, folder).match_details
    for _ in range(2):
        store.merge(details)
    return store.read()


# Streaming.


def stream_hero_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_hero_facts(
        spark, folder, f"{folder}/map_docs.parquet", root or run_dir(spark, "stream_hero_facts")
    )


def stream_weekly_best(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_weekly_best(
        spark, folder, f"{folder}/map_docs.parquet", root or run_dir(spark, "stream_weekly_best")
    )


def stream_owner_live_points(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_owner_live_points(
        spark, folder, f"{folder}/map_docs.parquet", root or run_dir(spark, "stream_owner_points")
    )


def stream_watermarked_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_watermarked_facts(
        spark, folder, f"{folder}/map_docs.parquet", root or run_dir(spark, "stream_watermarked")
    )


def stream_completed_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_completed_facts(
        spark, folder, f"{folder}/map_docs.parquet", f"{folder}/match_details.parquet",
        root or run_dir(spark, "stream_completed_facts"),
    )


def stream_missing_map_docs(spark: SparkSession, folder: str, root: str | None = None, hours: float = 24) -> DataFrame:
    shared_dir(spark)
    return alerts.stream_missing_map_docs(
        spark, folder, f"{folder}/map_docs.parquet", f"{folder}/match_details.parquet",
        root or run_dir(spark, "stream_missing_map_docs"), hours,
    )


def stream_match_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_match_status(
        spark, f"{folder}/match_details.parquet", root or run_dir(spark, "stream_match_status")
    )


def stream_landing_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_landing_monitor(
        spark, f"{folder}/map_docs.parquet", root or run_dir(spark, "stream_landings")
    )


def stream_late_map_docs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return streams.stream_late_map_docs(
        spark, folder, f"{folder}/map_docs.parquet", root or run_dir(spark, "stream_late")
    )


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    schedule = sched.schedule_with_competitors(t.match_feed, t.match_details, t.match_stages)
    return ratings.team_elo_ratings(
        spark, league.match_results(schedule), schedule, run_dir(spark, "team_elo")
    )


def team_elo_ratings_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    schedule = sched.schedule_with_competitors(t.match_feed, t.match_details, t.match_stages)
    return ratings.team_elo_ratings_by_stage(
        spark, league.match_results(schedule), schedule, run_dir(spark, "team_elo_by_stage")
    )


def upcoming_match_odds(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    schedule = sched.schedule_with_competitors(t.match_feed, t.match_details, t.match_stages)
    return ratings.upcoming_match_odds(schedule, team_elo_ratings(spark, folder))


# Player profiles.


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_players(_tables(spark, folder).season_feed)


def role_inference(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.role_inference(_tables(spark, folder).season_feed)


def player_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.player_style_clusters(_tables(spark, folder).season_feed)


def points_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    shared_dir(spark)
    # The forecast reads the points twice: to find the latest week and to average.
    points = score.weekly_max_points(_totals(t)).checkpoint()
    return profiles.points_forecast(points, t.match_stages)
