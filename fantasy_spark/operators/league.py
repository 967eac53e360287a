"""League analytics on top of the facts and reports: owner points and
standings, leaderboards, hero usage, form, team summaries, match results and
standings, week spans, feed cross-checks and approximate summaries.

Owners, roles, heroes and teams are few, so their groups are hot.  Every
aggregate here combines map-side before the shuffle, and every top-k uses a
rank filter that Spark limits per map task, so a hot group reaches its reducer
already reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import (
    FREE_AGENT,
    exact_sum,
    exact_sum_sql,
    normalize_name,
)
from fantasy_spark.operators.participation import match_and_map_counts
from fantasy_spark.operators.ranking import rank_overall, rank_within
from fantasy_spark.operators.reports import (
    REPORTS_CTE,
    SEASON_SCORES_CTE,
    scored_season,
    with_role,
)
from fantasy_spark.operators.scoring import known_team_facts


def owner_lines(rosters: DataFrame) -> DataFrame:
    """Distinct ``(player, fantasyTeam)`` roster pairs, handle upper-cased."""
    return rosters.select(normalize_name("player").alias("player"), "fantasyTeam").distinct()


def owner_weekly_points(weekly_best: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per owner and week, the points of the owner's players' best matches
    (tied best matches all count) and the number of such players."""
    lines = owner_lines(rosters).withColumnRenamed("player", "name")
    per_player = weekly_best.join(lines, "name").groupBy("fantasyTeam", "tag", "name").agg(
        exact_sum("points").alias("points")
    )
    return per_player.groupBy("fantasyTeam", "tag").agg(
        exact_sum("points").alias("points"), F.count(F.lit(1)).alias("players")
    )


def owner_standings(owner_weekly: DataFrame) -> DataFrame:
    """Season standings of owners by summed weekly points."""
    season = owner_weekly.groupBy("fantasyTeam").agg(
        exact_sum("points").alias("points"), F.count(F.lit(1)).alias("weeks")
    )
    return rank_overall(season, "points").select("fantasyTeam", "points", "weeks", "rank")


def free_agent_leaderboard(season_scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` undrafted players per role by season points, ties kept."""
    pool = season_scores.where(
        (F.col("`Fantasy Team`") == F.lit(FREE_AGENT)) & F.col("totalPoints").isNotNull()
    )
    return rank_within(pool, ["role"], "totalPoints", k).select(
        "role", "playerId", "name", "team", "totalPoints", "rank"
    )


def role_weekly_leaders(
    weekly_best: DataFrame, season_feed: DataFrame, k: int = 5
) -> DataFrame:
    """Top ``k`` players per role and week by best-match points, ties kept."""
    return rank_within(with_role(weekly_best, season_feed), ["role", "tag"], "points", k).select(
        "role", "tag", "name", "teamName", "matchID", "points", "rank"
    )


def hero_usage_by_week(facts: DataFrame) -> DataFrame:
    """Per hero and week: distinct players, player-maps and points.

    Facts repeat per team membership; distinct player-map-hero rows count once.
    """
    rows = facts.select("playerID", "matchID", "game", "hero", "points", "tag").distinct()
    return rows.groupBy("hero", "tag").agg(
        F.count_distinct("playerID").alias("players"),
        F.count(F.lit(1)).alias("maps"),
        F.sum("points").alias("points"),
    )


def league_weeks(match_stages: DataFrame) -> DataFrame:
    """Each league week tag with its stage and week number, for ordering."""
    return match_stages.select("tag", "stage", "week").distinct()


def player_form_trend(weekly_max: DataFrame, match_stages: DataFrame) -> DataFrame:
    """Week-over-week change of each player's best match points."""
    w = Window.partitionBy("name").orderBy("stage", "week")
    return (
        weekly_max.join(league_weeks(match_stages), "tag")
        .withColumn("prev_tag", F.lag("tag").over(w))
        .withColumn("prev_points", F.lag("points").over(w))
        .select(
            "name", "tag", "points", "prev_tag", "prev_points",
            (F.col("points") - F.col("prev_points")).alias("delta"),
        )
    )


def team_week_summary(facts: DataFrame) -> DataFrame:
    """Per pro team and week: matches, maps, players and points of its players."""
    known = known_team_facts(facts)
    counts = match_and_map_counts(known, ["teamName", "tag"], "matches", "maps")
    others = known.groupBy("teamName", "tag").agg(
        F.count_distinct("playerID").alias("players"), F.sum("points").alias("points")
    )
    return counts.join(others, ["teamName", "tag"]).select(
        "teamName", "tag", "matches", "maps", "players", "points"
    )


def match_results(schedule_with_competitors: DataFrame) -> DataFrame:
    """Result of each played match: both sides, their map wins and the winner."""
    s1 = F.get("scores", 0)["value"]
    s2 = F.get("scores", 1)["value"]
    return schedule_with_competitors.where(F.col("games") > 0).select(
        "id",
        "tag",
        F.col("c1.id").alias("team1_id"),
        F.col("c1.name").alias("team1"),
        F.col("c2.id").alias("team2_id"),
        F.col("c2.name").alias("team2"),
        s1.alias("score1"),
        s2.alias("score2"),
        F.when(s1 > s2, F.col("c1.id")).when(s2 > s1, F.col("c2.id")).alias("winner_id"),
    )


def decided_results(results: DataFrame) -> DataFrame:
    """Results with both team ids and both scores known."""
    return results.where(
        F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
        & F.col("score1").isNotNull() & F.col("score2").isNotNull()
    )


def team_standings(results: DataFrame) -> DataFrame:
    """League table of pro teams: match wins, losses and draws, map wins and losses."""
    r = decided_results(results)
    sides = r.select(
        F.col("team1_id").alias("team_id"), F.col("team1").alias("name"),
        F.col("score1").alias("own"), F.col("score2").alias("opp"),
    ).unionByName(
        r.select(
            F.col("team2_id").alias("team_id"), F.col("team2").alias("name"),
            F.col("score2").alias("own"), F.col("score1").alias("opp"),
        )
    )
    return sides.groupBy("team_id").agg(
        F.min("name").alias("name"),
        F.count_if(F.col("own") > F.col("opp")).alias("wins"),
        F.count_if(F.col("own") < F.col("opp")).alias("losses"),
        F.count_if(F.col("own") == F.col("opp")).alias("draws"),
        F.sum("own").cast("long").alias("map_wins"),
        F.sum("opp").cast("long").alias("map_losses"),
    )


def team_head_to_head(results: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met: meetings and each side's wins."""
    r = decided_results(results)
    first_is_a = F.col("team1_id") <= F.col("team2_id")
    a_score = F.when(first_is_a, F.col("score1")).otherwise(F.col("score2"))
    b_score = F.when(first_is_a, F.col("score2")).otherwise(F.col("score1"))
    return (
        r.select(
            F.least("team1_id", "team2_id").alias("team_a"),
            F.greatest("team1_id", "team2_id").alias("team_b"),
            a_score.alias("a"), b_score.alias("b"),
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("a") > F.col("b")).alias("wins_a"),
            F.count_if(F.col("b") > F.col("a")).alias("wins_b"),
            F.count_if(F.col("a") == F.col("b")).alias("draws"),
        )
    )


def week_spans(schedule: DataFrame) -> DataFrame:
    """Per league week: first and last match start, matches and played matches."""
    return schedule.where(F.col("date").isNotNull()).groupBy("tag").agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("games") > 0).alias("played"),
    )


def feed_vs_facts_rates(lines: DataFrame, season_feed: DataFrame) -> DataFrame:
    """Each player's eliminations per ten minutes from map stats beside the
    season feed's rate."""
    per_player = lines.groupBy("playerID").agg(
        F.coalesce(F.sum(F.when(F.col("stat") == "eliminations", F.col("value"))), F.lit(0.0)).alias("elims"),
        F.coalesce(F.sum(F.when(F.col("stat") == "time_played", F.col("value"))), F.lit(0.0)).alias("seconds"),
    )
    feed = season_feed.select(
        F.col("playerId").alias("playerID"), F.col("eliminations_avg_per_10m").alias("feed_rate")
    )
    facts_rate = F.when(
        F.col("seconds") != 0, F.col("elims") / F.col("seconds") * F.lit(600.0)
    )
    return per_player.join(feed, "playerID").select(
        "playerID", "elims", "seconds", facts_rate.alias("facts_rate"), "feed_rate",
        (facts_rate - F.col("feed_rate")).alias("diff"),
    )


def roster_owner_points(season_feed: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per roster owner: lines, lines matching a season player, and the season
    points of the matching records (null if none)."""
    season = scored_season(season_feed).select(
        F.col("name").alias("player"), "totalPoints", F.lit(True).alias("_hit")
    )
    per_line = (
        owner_lines(rosters)
        .join(season, "player", "left")
        .groupBy("fantasyTeam", "player")
        .agg(F.max("_hit").alias("_hit"), F.sum("totalPoints").alias("totalPoints"))
    )
    return per_line.groupBy("fantasyTeam").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("_hit")).alias("matched"),
        F.sum("totalPoints").alias("totalPoints"),
    )


def player_hero_shares(facts: DataFrame) -> DataFrame:
    """Per player and hero: season points and their share of the player's points."""
    per_hero = known_team_facts(facts).groupBy("name", "hero").agg(F.sum("points").alias("points"))
    total = F.sum("points").over(Window.partitionBy("name"))
    return per_hero.withColumn("_total", total).select(
        "name", "hero", "points",
        F.when(F.col("_total") != 0, F.col("points") / F.col("_total")).alias("share"),
    )


def approx_players_by_hero_week(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per hero and week (HyperLogLog++, combined
    map-side; repeated membership rows do not change the sketch)."""
    return facts.groupBy("hero", "tag").agg(
        F.approx_count_distinct("playerID", rsd).cast("double").alias("players_est")
    )


def approx_weekly_points_quantiles(
    weekly_best: DataFrame, season_feed: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of best-match points per role
    and week, with the exact row count."""
    rows = with_role(weekly_best, season_feed)
    return rows.groupBy("role", "tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("points", 0.5, accuracy).alias("p50"),
        F.percentile_approx("points", 0.9, accuracy).alias("p90"),
    )


# Reference SQL (DuckDB).

OWNER_CTE = (
    REPORTS_CTE
    + """,
owner_pairs AS (SELECT DISTINCT upper(player) AS name, fantasyTeam FROM rosters),
owner_player_week AS (
  SELECT o.fantasyTeam, b.tag, b.name, """
    + exact_sum_sql("b.points")
    + """ AS points
  FROM weekly_best b JOIN owner_pairs o ON o.name = b.name GROUP BY o.fantasyTeam, b.tag, b.name
),
owner_weekly AS (
  SELECT fantasyTeam, tag, """
    + exact_sum_sql("points")
    + """ AS points, count(*) AS players
  FROM owner_player_week GROUP BY fantasyTeam, tag
),
best_roles AS (
  SELECT b.*, coalesce(r.role, 'FreeAgent') AS role FROM weekly_best b LEFT JOIN roles r ON r.name = b.name
)"""
)

OWNER_WEEKLY_POINTS_SQL = f"WITH {OWNER_CTE} SELECT * FROM owner_weekly"

OWNER_STANDINGS_SQL = f"""WITH {OWNER_CTE},
s AS (
  SELECT fantasyTeam, {exact_sum_sql("points")} AS points, count(*) AS weeks
  FROM owner_weekly GROUP BY fantasyTeam
)
SELECT fantasyTeam, points, weeks,
  CAST(rank() OVER (ORDER BY round(points, 6) DESC) AS INTEGER) AS rank
FROM s"""

FREE_AGENT_LEADERBOARD_SQL = f"""WITH {SEASON_SCORES_CTE}
SELECT role, playerId, name, team, totalPoints, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY role ORDER BY round(totalPoints, 6) DESC) AS INTEGER) AS rank
  FROM season_scores WHERE "Fantasy Team" = 'FreeAgent' AND totalPoints IS NOT NULL)
WHERE rank <= 10"""

ROLE_WEEKLY_LEADERS_SQL = f"""WITH {OWNER_CTE}
SELECT role, tag, name, teamName, matchID, points, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY role, tag ORDER BY round(points, 6) DESC) AS INTEGER) AS rank
  FROM best_roles)
WHERE rank <= 5"""

HERO_USAGE_BY_WEEK_SQL = f"""WITH {OWNER_CTE}
SELECT hero, tag, count(DISTINCT playerID) AS players, count(*) AS maps, sum(points) AS points
FROM (SELECT DISTINCT playerID, matchID, game, hero, points, tag FROM facts)
GROUP BY hero, tag"""

PLAYER_FORM_TREND_SQL = f"""WITH {OWNER_CTE},
wmax AS (SELECT name, tag, max(points) AS points FROM match_totals GROUP BY name, tag),
weeks AS (SELECT DISTINCT tag, stage, week FROM match_stages)
SELECT name, tag, points, prev_tag, prev_points, points - prev_points AS delta FROM (
  SELECT w.name, w.tag, w.points,
    lag(w.tag) OVER (PARTITION BY w.name ORDER BY k.stage, k.week) AS prev_tag,
    lag(w.points) OVER (PARTITION BY w.name ORDER BY k.stage, k.week) AS prev_points
  FROM wmax w JOIN weeks k ON k.tag = w.tag)"""

TEAM_WEEK_SUMMARY_SQL = f"""WITH {OWNER_CTE}
SELECT teamName, tag, count(DISTINCT matchID) AS matches, count(DISTINCT (matchID, game)) AS maps,
  count(DISTINCT playerID) AS players, sum(points) AS points
FROM known GROUP BY teamName, tag"""

RESULTS_CTE = """
results AS (
  SELECT id, tag, c1.id AS team1_id, c1.name AS team1, c2.id AS team2_id, c2.name AS team2,
    scores[1].value AS score1, scores[2].value AS score2,
    CASE WHEN scores[1].value > scores[2].value THEN c1.id
         WHEN scores[2].value > scores[1].value THEN c2.id END AS winner_id
  FROM schedule WHERE games > 0
),
decided AS (
  SELECT * FROM results
  WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL AND score1 IS NOT NULL AND score2 IS NOT NULL
)"""

MATCH_RESULTS_SQL = f"WITH {OWNER_CTE}, {RESULTS_CTE} SELECT * FROM results"

TEAM_STANDINGS_SQL = f"""WITH {OWNER_CTE}, {RESULTS_CTE},
sides AS (
  SELECT team1_id AS team_id, team1 AS name, score1 AS own, score2 AS opp FROM decided
  UNION ALL
  SELECT team2_id, team2, score2, score1 FROM decided
)
SELECT team_id, min(name) AS name, count(*) FILTER (WHERE own > opp) AS wins,
  count(*) FILTER (WHERE own < opp) AS losses, count(*) FILTER (WHERE own = opp) AS draws,
  CAST(sum(own) AS BIGINT) AS map_wins, CAST(sum(opp) AS BIGINT) AS map_losses
FROM sides GROUP BY team_id"""

TEAM_HEAD_TO_HEAD_SQL = f"""WITH {OWNER_CTE}, {RESULTS_CTE},
pairs AS (
  SELECT least(team1_id, team2_id) AS team_a, greatest(team1_id, team2_id) AS team_b,
    CASE WHEN team1_id <= team2_id THEN score1 ELSE score2 END AS a,
    CASE WHEN team1_id <= team2_id THEN score2 ELSE score1 END AS b
  FROM decided
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE a > b) AS wins_a,
  count(*) FILTER (WHERE b > a) AS wins_b, count(*) FILTER (WHERE a = b) AS draws
FROM pairs GROUP BY team_a, team_b"""

WEEK_SPANS_SQL = f"""WITH {OWNER_CTE}
SELECT tag, min(date) AS first, max(date) AS last, count(*) AS matches,
  count(*) FILTER (WHERE games > 0) AS played
FROM schedule WHERE date IS NOT NULL GROUP BY tag"""

FEED_VS_FACTS_RATES_SQL = f"""WITH {OWNER_CTE},
per AS (
  SELECT playerID, coalesce(sum(value) FILTER (WHERE stat = 'eliminations'), 0) AS elims,
    coalesce(sum(value) FILTER (WHERE stat = 'time_played'), 0) AS seconds
  FROM lines GROUP BY playerID
)
SELECT p.playerID, p.elims, p.seconds,
  CASE WHEN p.seconds <> 0 THEN p.elims / p.seconds * 600 END AS facts_rate,
  s.eliminations_avg_per_10m AS feed_rate,
  CASE WHEN p.seconds <> 0 THEN p.elims / p.seconds * 600 END - s.eliminations_avg_per_10m AS diff
FROM per p JOIN season_feed s ON s.playerId = p.playerID"""

ROSTER_OWNER_POINTS_SQL = f"""WITH {SEASON_SCORES_CTE},
pairs AS (SELECT DISTINCT upper(player) AS player, fantasyTeam FROM rosters),
recs AS (SELECT name, points10m * (minutes_played / 10.0) AS totalPoints FROM season),
per_line AS (
  SELECT p.fantasyTeam, p.player, bool_or(r.name IS NOT NULL) AS hit, sum(r.totalPoints) AS totalPoints
  FROM pairs p LEFT JOIN recs r ON r.name = p.player GROUP BY p.fantasyTeam, p.player
)
SELECT fantasyTeam, count(*) AS players, count(*) FILTER (WHERE hit) AS matched,
  sum(totalPoints) AS totalPoints
FROM per_line GROUP BY fantasyTeam"""

PLAYER_HERO_SHARES_SQL = f"""WITH {OWNER_CTE},
ph AS (SELECT name, hero, sum(points) AS points FROM known GROUP BY name, hero)
SELECT name, hero, points,
  CASE WHEN sum(points) OVER (PARTITION BY name) <> 0
       THEN points / sum(points) OVER (PARTITION BY name) END AS share
FROM ph"""
