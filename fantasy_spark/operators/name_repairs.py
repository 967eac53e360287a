"""Finds the player meant by a misspelt handle, without comparing all pairs of names.

If two names differ by at most k inserted, deleted or replaced characters, then
leaving up to k characters out of each gives them a form in common.  Both sides are
indexed by these forms, so only names that share one are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import normalize_name
from fantasy_spark.operators.quality import unmatched_owner_names


def shortened(name: str, most: int) -> Column:
    """All distinct forms of ``name`` with up to ``most`` of its characters left out."""

    def one_less(form: Column) -> Column:
        places = F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(form, F.lit(1), i - 1), F.substr(form, i + 1)))

    forms = last = F.array(F.col(name))
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        forms = F.array_union(forms, last)
    return forms


def near_names(names: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """``name, suggestion, distance``: the names of ``known`` nearest to each of ``names``; equally near ones all stay.

    Both frames have distinct values in ``name``.  Names with nothing within
    ``max_distance`` edits are absent.
    """
    left = names.select("name", F.explode(shortened("name", max_distance)).alias("form"))
    right = known.select(F.col("name").alias("suggestion"), F.explode(shortened("name", max_distance)).alias("form"))
    pairs = left.join(right, "form").select("name", "suggestion").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "suggestion")).where(F.col("distance") <= max_distance)
    order = Window.partitionBy("name").orderBy("distance")
    return near.withColumn("rank", F.rank().over(order)).where("rank = 1").drop("rank")


def owner_name_repairs(draft_picks: DataFrame, rosters: DataFrame, season_feed: DataFrame, max_distance: int = 2) -> DataFrame:
    """The players that draft and roster lines without a match most likely mean.

    Names are compared upper-cased and without the line's outer spaces; ``source``,
    ``player`` and ``owner`` stay as written.
    """
    lines = unmatched_owner_names(draft_picks, rosters, season_feed).withColumn("name", F.trim(normalize_name("player")))
    known = season_feed.select(normalize_name("name").alias("name")).distinct()
    near = near_names(lines.select("name").distinct(), known, max_distance)
    return lines.join(near, "name").select("source", "player", "owner", "suggestion", "distance")


# Reference SQL (DuckDB); it compares every line with every name.  Its distance counts bytes,
# so it holds for names without accents.

OWNER_NAME_REPAIRS_SQL = """
WITH names AS (SELECT DISTINCT upper(name) AS suggestion FROM season_feed),
lines AS (
  SELECT DISTINCT 'draft' AS source, player, fantasy_team AS owner FROM draft_picks
  WHERE player NOT IN (SELECT suggestion FROM names)
  UNION
  SELECT 'rosters', player, fantasyTeam FROM rosters WHERE upper(player) NOT IN (SELECT suggestion FROM names)
),
pairs AS (
  SELECT l.*, n.suggestion, levenshtein(trim(upper(l.player), ' '), n.suggestion) AS distance FROM lines l, names n
)
SELECT source, player, owner, suggestion, CAST(distance AS INTEGER) AS distance FROM (
  SELECT *, min(distance) OVER (PARTITION BY source, player, owner) AS least FROM pairs)
WHERE distance = least AND distance <= 2"""
