"""Fantasy scoring over hero facts: match totals, weekly bests, main heroes
and season totals.

Maxima are recovered with a rank filter inside the player-week, never with a
join back on the score, so equal scores of other players or weeks cannot leak
in.  Points are compared rounded to six places.  ``rank() == 1`` lets Spark
insert a partial group limit before the shuffle, so each map task ships only
its best rows per player-week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import exact_sum, exact_sum_sql
from fantasy_spark.operators.documents import HERO_FACTS_CTE
from fantasy_spark.operators.ranking import rank_within

MEASURES = ["eliminations", "damage", "healing", "points"]


def known_team_facts(facts: DataFrame) -> DataFrame:
    """Facts of players whose team the team feed knows; the reports drop the rest."""
    return facts.where(F.col("teamName").isNotNull())


def match_totals(facts: DataFrame) -> DataFrame:
    """Per ``(name, tag, teamName, matchID)``, the measures summed over maps and heroes."""
    return known_team_facts(facts).groupBy("name", "tag", "teamName", "matchID").agg(
        *[exact_sum(m).alias(m) for m in MEASURES]
    )


def weekly_max_points(totals: DataFrame) -> DataFrame:
    """Each player's highest match total per league week."""
    return totals.groupBy("name", "tag").agg(F.max("points").alias("points"))


def weekly_best_match(totals: DataFrame) -> DataFrame:
    """Each player's best match per league week; tied matches all stay."""
    return rank_within(totals, ["name", "tag"], "points", 1).select(
        "name", "tag", "teamName", "matchID", "eliminations", "damage", "healing", "points"
    )


def hero_week_points(facts: DataFrame) -> DataFrame:
    """Points per player, league week and hero (names compared exactly)."""
    return known_team_facts(facts).groupBy("name", "tag", "hero").agg(
        exact_sum("points").alias("points")
    )


def weekly_main_hero(hero_points: DataFrame) -> DataFrame:
    """The hero with the most points per player-week; tied heroes all stay."""
    return rank_within(hero_points, ["name", "tag"], "points", 1).select(
        "name", "tag", F.col("hero").alias("main")
    )


def season_totals(weekly_best: DataFrame) -> DataFrame:
    """Per player, the season sum of weekly best matches (ties all count)."""
    return weekly_best.groupBy("name").agg(
        *[exact_sum(m).alias(m) for m in ["points", "eliminations", "damage", "healing"]]
    )


# Reference SQL (DuckDB).

SCORING_CTE = (
    HERO_FACTS_CTE
    + """,
match_totals AS (
  SELECT name, tag, teamName, matchID, {sum_e} AS eliminations, {sum_d} AS damage,
    {sum_h} AS healing, {sum_p} AS points
  FROM known GROUP BY name, tag, teamName, matchID
),
weekly_best AS (
  SELECT name, tag, teamName, matchID, eliminations, damage, healing, points FROM (
    SELECT *, max(round(points, 6)) OVER (PARTITION BY name, tag) AS best FROM match_totals)
  WHERE round(points, 6) = best
),
hero_week AS (
  SELECT name, tag, hero, {sum_p} AS points FROM known GROUP BY name, tag, hero
),
mains AS (
  SELECT name, tag, hero AS main FROM (
    SELECT *, max(round(points, 6)) OVER (PARTITION BY name, tag) AS best FROM hero_week)
  WHERE round(points, 6) = best
),
season_totals AS (
  SELECT name, {sum_p} AS points, {sum_e} AS eliminations, {sum_d} AS damage,
    {sum_h} AS healing
  FROM weekly_best GROUP BY name
)""".format(
        sum_e=exact_sum_sql("eliminations"),
        sum_d=exact_sum_sql("damage"),
        sum_h=exact_sum_sql("healing"),
        sum_p=exact_sum_sql("points"),
    )
)

MATCH_TOTALS_SQL = f"WITH {SCORING_CTE} SELECT * FROM match_totals"
WEEKLY_MAX_POINTS_SQL = (
    f"WITH {SCORING_CTE} SELECT name, tag, max(points) AS points FROM match_totals GROUP BY name, tag"
)
WEEKLY_BEST_MATCH_SQL = f"WITH {SCORING_CTE} SELECT * FROM weekly_best"
HERO_WEEK_POINTS_SQL = f"WITH {SCORING_CTE} SELECT * FROM hero_week"
WEEKLY_MAIN_HERO_SQL = f"WITH {SCORING_CTE} SELECT * FROM mains"
SEASON_TOTALS_SQL = f"WITH {SCORING_CTE} SELECT * FROM season_totals"
