"""Elo strength ratings of pro teams, updated match by match in schedule order.

A sequential fold over all matches would put the whole schedule through one
task.  Instead the fold runs in rounds.  Each team's matches are numbered once.
A match is ready when it is the next one of both its teams; ready matches share
no team, so applying all of them at once gives exactly the ratings of the
sequential fold.  The number of rounds is the length of the longest chain of
matches linked by shared teams (about the number of matches a team plays), not
the number of matches.

A round reads the ratings once, so several rounds form one plan.  Only every
``ROUNDS_PER_WRITE`` rounds the ratings, one row per team, are written to the
shared folder; this bounds the plan and what a lost executor recomputes.  The
match table is sorted by match number, and each plan reads only the numbers it
can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fantasy_spark.operators.league import decided_results

START_RATING = 1500.0
K_FACTOR = 32.0
ROUNDS_PER_WRITE = 4


def numbered_sides(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per team of each decided match, with the match's number ``n``
    among the team's matches by start time (unknown last), then id.

    ``score`` is 1, 0.5 or 0 for the first team, ``sides`` the number of
    different teams in the match.
    """
    first, second = F.col("team1_id"), F.col("team2_id")
    matches = decided_results(results).join(schedule.select("id", "startDate"), "id").select(
        "id",
        "startDate",
        F.when(F.col("score1") > F.col("score2"), 1.0)
        .when(F.col("score1") < F.col("score2"), 0.0)
        .otherwise(0.5)
        .alias("score"),
        F.when(first == second, 1).otherwise(2).alias("sides"),
        "team1_id",
        F.explode(F.array_distinct(F.array(first, second))).alias("team_id"),
    )
    order = Window.partitionBy("team_id").orderBy(F.col("startDate").asc_nulls_last(), "id")
    return matches.select(
        "id",
        "score",
        "sides",
        "team_id",
        (F.col("team_id") == F.col("team1_id")).alias("first"),
        F.row_number().over(order).cast("long").alias("n"),
    )


def expected_score(own: Column, other: Column) -> Column:
    """The share of the result that a side rated ``own`` can expect against one rated ``other``."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (other - own) / F.lit(400.0)))


def play_round(ratings: DataFrame, sides: DataFrame, k: float) -> DataFrame:
    """The ratings after every match that is the next one of all its teams."""
    upcoming = ratings.withColumn("n", F.col("matches") + 1).join(sides, ["team_id", "n"], "left")
    # A team without a next match forms a group of its own.
    match = Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("team_id")))
    first = F.max(F.when(F.col("first"), F.col("rating"))).over(match)
    second = F.max(F.when(~F.col("first"), F.col("rating"))).over(match)
    gain = F.lit(k) * (F.col("score") - expected_score(first, second))
    ready = F.count("id").over(match) == F.col("sides")
    # A team that meets itself gains what it loses.
    change = F.when(F.col("sides") == 1, 0.0).when(F.col("first"), gain).otherwise(-gain)
    return upcoming.select(
        "team_id",
        F.when(ready, F.col("rating") + change).otherwise(F.col("rating")).alias("rating"),
        F.when(ready, F.col("n")).otherwise(F.col("matches")).alias("matches"),
        "total",
    )


def team_elo_ratings(
    spark: SparkSession,
    results: DataFrame,
    schedule: DataFrame,
    root: str,
    start: float = START_RATING,
    k: float = K_FACTOR,
) -> DataFrame:
    """``team_id, rating, matches`` after every decided match, in schedule
    order; the matches and the ratings are written under ``root``."""
    numbered_sides(results, schedule).sort("n").write.parquet(f"{root}/sides")
    sides = spark.read.parquet(f"{root}/sides")
    ratings = sides.groupBy("team_id").agg(F.count(F.lit(1)).alias("total")).select(
        "team_id", F.lit(start).alias("rating"), F.lit(0).cast("long").alias("matches"), "total"
    )
    written = 0
    while True:
        ratings.write.parquet(f"{root}/ratings-{written}")
        ratings = spark.read.parquet(f"{root}/ratings-{written}")
        waiting = ratings.where(F.col("matches") < F.col("total")).agg(
            F.min("matches").alias("low"), F.max("matches").alias("high")
        ).first()
        if waiting.low is None:
            return ratings.drop("total")
        reachable = sides.where(F.col("n").between(waiting.low + 1, waiting.high + ROUNDS_PER_WRITE))
        for _ in range(ROUNDS_PER_WRITE):
            ratings = play_round(ratings, reachable, k)
        written += 1


def team_elo_ratings_by_stage(
    spark: SparkSession, results: DataFrame, schedule: DataFrame, root: str, start: float = START_RATING, k: float = K_FACTOR
) -> DataFrame:
    """``stage, team_id, rating, matches``: ratings that start afresh in every stage of the calendar.

    A team counts as another one in each stage, so all stages are played at once, in as
    many rounds as the longest of them needs.  A team cannot meet itself here.
    """

    def in_stage(team: str) -> Column:
        return F.when(F.col(team).isNotNull(), F.struct("stage", F.col(team).alias("team_id"))).alias(team)

    own = results.where(F.col("team1_id") != F.col("team2_id")).join(schedule.select("id", "stage"), "id")
    staged = own.select("id", in_stage("team1_id"), in_stage("team2_id"), "score1", "score2")
    return team_elo_ratings(spark, staged, schedule, root, start, k).select("team_id.*", "rating", "matches")


def upcoming_match_odds(schedule: DataFrame, ratings: DataFrame, start: float = START_RATING) -> DataFrame:
    """Each match without a completed map, with both teams' ratings and the share the first can expect.

    ``schedule`` names the first two competitors; a match that lacks one of them, or names
    one twice, is still to be decided and absent.  A team without a rating has ``start``.
    """
    teams = F.col("c1.id").alias("team1_id"), F.col("c2.id").alias("team2_id")
    matches = schedule.where(F.col("games") == 0).select("id", "tag", "date", *teams).where(F.col("team1_id") != F.col("team2_id"))
    for side in ("1", "2"):
        rated = ratings.select(F.col("team_id").alias(f"team{side}_id"), F.col("rating").alias(f"rating{side}"))
        matches = matches.join(rated, f"team{side}_id", "left")
    own, other = (F.coalesce(f"rating{side}", F.lit(start)) for side in ("1", "2"))
    return matches.select(
        "id", "tag", "date", "team1_id", "team2_id", own.alias("rating1"), other.alias("rating2"), expected_score(own, other).alias("expected1")
    )
