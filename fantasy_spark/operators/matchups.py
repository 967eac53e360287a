"""Whom players really played for, and what teams concede to their opponents.

The player feed lists memberships without dates, and a player may have several.  The
map documents say under which team a player stood in each match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import exact_sum
from fantasy_spark.operators import documents as docs
from fantasy_spark.operators.league import OWNER_CTE, RESULTS_CTE
from fantasy_spark.operators.reports import with_role
from fantasy_spark.operators.schedule import map_manifest, played_matches


def membership_spans(map_docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per player, team and unbroken run of the player's matches for that team.

    A player's matches are those of completed maps with a stat entry of theirs, in order
    of start (unknown starts last) and id; matches without the player break nothing.
    ``points`` scores the entries under that team only.  The runs are found by numbering:
    inside a run, a match's place among all of the player's matches and its place among
    those for the team grow alike.
    """
    lines = docs.hero_stat_lines(docs.completed_docs(map_docs, map_manifest(played_matches(schedule)), docs.SCORED_STATS))
    wide = docs.hero_stat_pivot(lines.where(F.col("teamID").isNotNull()), carry=["teamID"])
    scored = wide.select("playerID", "teamID", "matchID", docs.wide_points().alias("points"))
    played = scored.groupBy("playerID", "teamID", "matchID").agg(exact_sum("points").alias("points"))
    dated = played.join(schedule.select(F.col("id").alias("matchID"), "date"), "matchID")

    by_time = [F.col("date").asc_nulls_last(), F.col("matchID")]
    place = F.dense_rank().over(Window.partitionBy("playerID").orderBy(*by_time))
    own_place = F.row_number().over(Window.partitionBy("playerID", "teamID").orderBy(*by_time))
    ends = F.struct("place", "matchID", "date")
    return (
        dated.withColumn("place", place)
        .withColumn("run", F.col("place") - own_place)
        .groupBy("playerID", "teamID", "run")
        .agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.count(F.lit(1)).alias("matches"), exact_sum("points").alias("points"))
        .select(
            "playerID",
            "teamID",
            F.col("first.matchID").alias("first_match"),
            F.col("last.matchID").alias("last_match"),
            F.col("first.date").alias("started"),
            F.col("last.date").alias("ended"),
            "matches",
            "points",
        )
    )


def points_conceded(facts: DataFrame, results: DataFrame, season_feed: DataFrame) -> DataFrame:
    """Per pro team and role, the mean points that opposing players of that role score in a match.

    A fact counts if its team is one of the match's two sides; the other side concedes the
    points.  A player with several season records appears once for each.
    """
    two_sided = results.where(F.col("team1_id") != F.col("team2_id"))
    sides = two_sided.select(
        F.col("id").alias("matchID"),
        F.explode(
            F.array(
                F.struct(F.col("team1_id").alias("teamID"), F.col("team2_id").alias("team_id")),
                F.struct(F.col("team2_id").alias("teamID"), F.col("team1_id").alias("team_id")),
            )
        ).alias("side"),
    ).select("matchID", "side.*")
    # Two directory records of one team repeat a fact.
    heroes = facts.select("playerID", "name", "matchID", "game", "hero", "teamID", "points").distinct()
    appearances = heroes.join(sides, ["matchID", "teamID"]).groupBy("playerID", "name", "matchID", "team_id").agg(exact_sum("points").alias("points"))
    matches = with_role(appearances, season_feed).groupBy("team_id", "role", "matchID").agg(
        F.count(F.lit(1)).alias("appearances"), exact_sum("points").alias("points")
    )
    return (
        matches.groupBy("team_id", "role")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("appearances").alias("appearances"), exact_sum("points").alias("points"))
        .select("team_id", "role", "matches", "appearances", (F.col("points") / F.col("appearances")).alias("points_per_appearance"))
    )


# Reference SQL (DuckDB).

POINTS_CONCEDED_SQL = f"""
WITH {OWNER_CTE}, {RESULTS_CTE},
heroes AS (SELECT DISTINCT playerID, name, matchID, game, hero, teamID, points FROM facts),
sides AS (
  SELECT id AS matchID, team1_id AS teamID, team2_id AS team_id FROM results WHERE team1_id <> team2_id
  UNION ALL SELECT id, team2_id, team1_id FROM results WHERE team1_id <> team2_id
),
appearances AS (
  SELECT h.playerID, h.name, h.matchID, s.team_id, sum(h.points) AS points
  FROM heroes h JOIN sides s ON s.matchID = h.matchID AND s.teamID = h.teamID GROUP BY ALL
)
SELECT a.team_id, coalesce(f.role, 'FreeAgent') AS role, count(DISTINCT a.matchID) AS matches,
  count(*) AS appearances, avg(a.points) AS points_per_appearance
FROM appearances a LEFT JOIN season_feed f ON upper(f.name) = a.name
GROUP BY a.team_id, coalesce(f.role, 'FreeAgent')"""
