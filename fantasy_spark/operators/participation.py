"""Participation counts and play shares over hero facts.

A map is the pair ``(matchID, game)``.  Distinct counts are staged: facts are
reduced to distinct maps per key, then counted per match, then per key.  Each
step shrinks the rows and combines map-side, so hot team keys stay cheap, and
no ``Expand`` doubles the input as two distinct aggregates in one step would.
Play shares bring the rows of a team's match together once, for both counts and
for the join of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import play_ratio
from fantasy_spark.operators.scoring import SCORING_CTE, known_team_facts


def match_and_map_counts(
    df: DataFrame, keys: list[str], matches: str, maps: str
) -> DataFrame:
    """Per ``keys``: distinct ``matchID`` as ``matches`` and distinct
    ``(matchID, game)`` as ``maps``."""
    per_match = (
        df.select(*keys, "matchID", "game")
        .distinct()
        .groupBy(*keys, "matchID")
        .agg(F.count(F.lit(1)).alias("_maps"))
    )
    return per_match.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(matches), F.sum("_maps").alias(maps)
    )


def weekly_activity(facts: DataFrame) -> DataFrame:
    """Per player id and league week, distinct matches and maps played."""
    return match_and_map_counts(facts, ["playerID", "tag"], "matches", "maps")


def attach_weekly_activity(facts: DataFrame, activity: DataFrame) -> DataFrame:
    """Adds a player-week's match and map counts to each of its fact rows."""
    return facts.join(activity, ["playerID", "tag"])


def player_participation(facts: DataFrame) -> DataFrame:
    """Per player name, distinct matches and maps over all facts, including
    those of players whose team is unknown."""
    return match_and_map_counts(facts, ["name"], "matchesPlayed", "mapsPlayed")


def team_participation(facts: DataFrame) -> DataFrame:
    """Per pro team name, distinct matches and maps any of its players appear in."""
    return match_and_map_counts(
        known_team_facts(facts), ["teamName"], "matchesPlayedTeam", "mapsPlayedTeam"
    )


def team_participation_by_abbrev(facts: DataFrame) -> DataFrame:
    """The same per team abbreviation; teams sharing one are counted together."""
    return match_and_map_counts(
        known_team_facts(facts).where(F.col("abbrev").isNotNull()),
        ["abbrev"],
        "matchesPlayedTeam",
        "mapsPlayedTeam",
    )


def match_play_share(facts: DataFrame) -> DataFrame:
    """Per player, team, week and match: maps played against the maps the team
    played in that match, and their ratio."""
    known = known_team_facts(facts)
    played = (
        known.select("name", "teamName", "tag", "matchID", "game")
        .repartition("teamName", "matchID")
        .distinct()
        .groupBy("name", "teamName", "tag", "matchID")
        .agg(F.count(F.lit(1)).alias("playedMaps"))
    )
    team = (
        known.select("teamName", "matchID", "game")
        .distinct()
        .groupBy("teamName", "matchID")
        .agg(F.count(F.lit(1)).alias("totalMaps"))
    )
    return played.join(team, ["teamName", "matchID"]).select(
        "name", "teamName", "tag", "matchID", "playedMaps", "totalMaps",
        play_ratio(F.col("playedMaps"), F.col("totalMaps")).alias("percentPlay"),
    )


def weekly_play_share(share: DataFrame) -> DataFrame:
    """Per player, team and week: summed map counts and the mean of the
    per-match ratios, over matches the player appeared in."""
    return share.groupBy("name", "teamName", "tag").agg(
        F.sum("playedMaps").alias("playedMaps"),
        F.sum("totalMaps").alias("totalMaps"),
        F.avg("percentPlay").alias("percentPlay"),
    )


def season_play_share(facts: DataFrame) -> DataFrame:
    """Per player and team, the player's maps over the team's maps for the
    season; matches the player missed count in the denominator."""
    pairs = known_team_facts(facts).select("name", "teamName").distinct()
    return (
        pairs.join(player_participation(facts).select("name", "mapsPlayed"), "name")
        .join(team_participation(facts).select("teamName", "mapsPlayedTeam"), "teamName")
        .select(
            "name", "teamName", "mapsPlayed", "mapsPlayedTeam",
            play_ratio(F.col("mapsPlayed"), F.col("mapsPlayedTeam")).alias("percentPlayedTotal"),
        )
    )


# Reference SQL (DuckDB).

PARTICIPATION_CTE = (
    SCORING_CTE
    + """,
player_part AS (
  SELECT name, count(DISTINCT matchID) AS matchesPlayed, count(DISTINCT (matchID, game)) AS mapsPlayed
  FROM facts GROUP BY name
),
team_part AS (
  SELECT teamName, count(DISTINCT matchID) AS matchesPlayedTeam,
    count(DISTINCT (matchID, game)) AS mapsPlayedTeam
  FROM known GROUP BY teamName
),
match_share AS (
  SELECT p.name, p.teamName, p.tag, p.matchID, p.playedMaps, t.totalMaps,
    p.playedMaps / t.totalMaps AS percentPlay
  FROM (SELECT name, teamName, tag, matchID, count(DISTINCT game) AS playedMaps FROM known
        GROUP BY name, teamName, tag, matchID) p
  JOIN (SELECT teamName, matchID, count(DISTINCT game) AS totalMaps FROM known
        GROUP BY teamName, matchID) t
  ON p.teamName = t.teamName AND p.matchID = t.matchID
),
week_share AS (
  SELECT name, teamName, tag, sum(playedMaps) AS playedMaps, sum(totalMaps) AS totalMaps,
    avg(percentPlay) AS percentPlay
  FROM match_share GROUP BY name, teamName, tag
)"""
)

WEEKLY_ACTIVITY_SQL = f"""WITH {PARTICIPATION_CTE}
SELECT playerID, tag, count(DISTINCT matchID) AS matches, count(DISTINCT (matchID, game)) AS maps
FROM facts GROUP BY playerID, tag"""

HERO_FACT_ACTIVITY_SQL = f"""WITH {PARTICIPATION_CTE},
activity AS (
  SELECT playerID, tag, count(DISTINCT matchID) AS matches, count(DISTINCT (matchID, game)) AS maps
  FROM facts GROUP BY playerID, tag
)
SELECT f.playerID, f.tag, f.* EXCLUDE (playerID, tag), a.matches, a.maps
FROM facts f JOIN activity a ON a.playerID = f.playerID AND a.tag = f.tag"""

PLAYER_PARTICIPATION_SQL = f"WITH {PARTICIPATION_CTE} SELECT * FROM player_part"

TEAM_PARTICIPATION_SQL = f"WITH {PARTICIPATION_CTE} SELECT * FROM team_part"

TEAM_PARTICIPATION_BY_ABBREV_SQL = f"""WITH {PARTICIPATION_CTE}
SELECT abbrev, count(DISTINCT matchID) AS matchesPlayedTeam,
  count(DISTINCT (matchID, game)) AS mapsPlayedTeam
FROM known WHERE abbrev IS NOT NULL GROUP BY abbrev"""

MATCH_PLAY_SHARE_SQL = f"WITH {PARTICIPATION_CTE} SELECT * FROM match_share"

WEEKLY_PLAY_SHARE_SQL = f"WITH {PARTICIPATION_CTE} SELECT * FROM week_share"

SEASON_PLAY_SHARE_SQL = f"""WITH {PARTICIPATION_CTE}
SELECT k.name, k.teamName, p.mapsPlayed, t.mapsPlayedTeam,
  p.mapsPlayed / t.mapsPlayedTeam AS percentPlayedTotal
FROM (SELECT DISTINCT name, teamName FROM known) k
JOIN player_part p ON p.name = k.name JOIN team_part t ON t.teamName = k.teamName"""
