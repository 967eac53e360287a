"""The owner-facing reports: season scores, weekly and season fantasy
reports, the hero detail report and the season summary.

Each report is a star join of small aggregates of the hero facts (keyed by
player, team or player-week) onto a fact-grain table.  The aggregates are
orders of magnitude smaller than the facts; adaptive execution broadcasts them
when their measured size is under the broadcast threshold and falls back to a
sort-merge join otherwise.

Enrichment lookups (season role, contest label, roster owner) are left joins
that keep every matching row, so a handle on two roster lines yields two report
rows; absent text becomes ``FreeAgent``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import (
    FREE_AGENT,
    minutes_played,
    normalize_name,
    or_free_agent,
    play_ratio,
    points_per_10m,
    total_points,
)
from fantasy_spark.operators.participation import (
    PARTICIPATION_CTE,
    match_and_map_counts,
    match_play_share,
    player_participation,
    team_participation,
    weekly_play_share,
)
from fantasy_spark.operators.scoring import (
    hero_week_points,
    known_team_facts,
    match_totals,
    season_totals,
    weekly_best_match,
    weekly_main_hero,
)

# Column order of the season scores: the season feed's fields in alphabetical
# order, as the feed delivers them, then the owner and the three derived values.
SEASON_SCORE_COLUMNS = [
    "deaths_avg_per_10m",
    "eliminations_avg_per_10m",
    "final_blows_avg_per_10m",
    "healing_avg_per_10m",
    "hero_damage_avg_per_10m",
    "name",
    "playerId",
    "role",
    "team",
    "teamId",
    "time_played_total",
    "ultimates_earned_avg_per_10m",
    "Fantasy Team",
    "points10m",
    "minutes_played",
    "totalPoints",
]


def scored_season(season_feed: DataFrame) -> DataFrame:
    """Season records with the handle upper-cased and the derived points."""
    p10 = points_per_10m(
        F.col("eliminations_avg_per_10m"), F.col("healing_avg_per_10m"),
        F.col("hero_damage_avg_per_10m"),
    )
    mins = minutes_played(F.col("time_played_total"))
    return season_feed.withColumn("name", normalize_name("name")).withColumns(
        {
            "points10m": p10,
            "minutes_played": mins,
            "totalPoints": total_points(p10, mins),
        }
    )


def season_scores(season_feed: DataFrame, draft_picks: DataFrame) -> DataFrame:
    """Season feed with each player's draft owner and fantasy points.

    The draft lists handles upper-cased but untrimmed, so it is matched as
    written against the upper-cased feed name; an undrafted player, and a
    missing role, become ``FreeAgent``.  Numbers stay null when missing.
    """
    draft = draft_picks.select(
        F.col("player").alias("_player"), F.col("fantasy_team").alias("Fantasy Team")
    )
    scored = scored_season(season_feed)
    return (
        scored.join(draft, scored["name"] == draft["_player"], "left")
        .withColumn("role", or_free_agent("role"))
        .withColumn("Fantasy Team", or_free_agent("Fantasy Team"))
        .select(*[F.col(f"`{c}`") for c in SEASON_SCORE_COLUMNS])
    )


def available_players(scored: DataFrame, owner: str) -> DataFrame:
    """One owner's drafted players plus every free agent."""
    return scored.where(F.col("`Fantasy Team`").isin(owner, FREE_AGENT))


def season_roles(season_feed: DataFrame) -> DataFrame:
    """Upper-cased handle and role of every season record."""
    return season_feed.select(normalize_name("name").alias("name"), "role")


def with_role(df: DataFrame, season_feed: DataFrame) -> DataFrame:
    """Adds ``role``: one row per matching season record, ``FreeAgent`` if none."""
    return df.join(season_roles(season_feed), "name", "left").withColumn(
        "role", or_free_agent("role")
    )


def roster_lines(rosters: DataFrame) -> DataFrame:
    """Every roster line with the handle upper-cased (repeated lines stay)."""
    return rosters.select(normalize_name("player").alias("player"), "fantasyTeam")


def with_owner(df: DataFrame, rosters: DataFrame) -> DataFrame:
    """Adds ``player`` and ``fantasyTeam`` from each roster line of the
    handle, or ``FreeAgent`` for both."""
    lines = roster_lines(rosters).withColumnRenamed("player", "_player")
    return (
        df.join(lines, df["name"] == lines["_player"], "left")
        .withColumn("player", or_free_agent("_player"))
        .withColumn("fantasyTeam", or_free_agent("fantasyTeam"))
        .drop("_player")
    )


def with_contest(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Adds the match's contest label, ``FreeAgent`` if unknown."""
    labels = schedule.select(F.col("id").alias("matchID"), "contest")
    return df.join(labels, "matchID", "left").withColumn("contest", or_free_agent("contest"))


def with_participation(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Adds the player's and the team's season match and map counts and
    ``percentPlayedTotal``."""
    players = player_participation(facts).withColumnRenamed("mapsPlayed", "totalMapsPlayed")
    teams = team_participation(facts).withColumnRenamed("mapsPlayedTeam", "totalTeamMapsPlayed")
    return (
        df.join(players, "name")
        .join(teams, "teamName")
        .withColumn(
            "percentPlayedTotal",
            play_ratio(F.col("totalMapsPlayed"), F.col("totalTeamMapsPlayed")),
        )
    )


def with_week_share(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Adds the player-team-week play share."""
    return df.join(weekly_play_share(match_play_share(facts)), ["name", "teamName", "tag"], "left")


def with_main(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Adds each main hero of the player-week (tied mains multiply rows)."""
    return df.join(weekly_main_hero(hero_week_points(facts)), ["name", "tag"], "left")


WEEKLY_REPORT_COLUMNS = [
    "name", "role", "tag", "teamName", "contest", "matchesPlayed", "matchesPlayedTeam",
    "totalMapsPlayed", "totalTeamMapsPlayed", "points", "eliminations", "damage", "healing",
    "player", "fantasyTeam", "percentPlayedTotal", "playedMaps", "totalMaps", "percentPlay",
    "main",
]


def weekly_fantasy_report(
    facts: DataFrame, schedule: DataFrame, season_feed: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Each player's best match of each league week, enriched."""
    best = weekly_best_match(match_totals(facts))
    rows = with_participation(with_contest(with_role(best, season_feed), schedule), facts)
    rows = with_main(with_owner(with_week_share(rows, facts), rosters), facts)
    return rows.select(*WEEKLY_REPORT_COLUMNS)


SEASON_REPORT_COLUMNS = [
    "name", "role", "teamName", "matchesPlayed", "matchesPlayedTeam", "mapsPlayed",
    "mapsPlayedTeam", "points", "eliminations", "damage", "healing", "player", "fantasyTeam",
]


def season_fantasy_report(
    facts: DataFrame, season_feed: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Per player, the season sum of weekly best matches with role, team,
    participation counts and roster owner.  Play shares and mains are not
    involved, so their ties cannot count a week twice."""
    best = weekly_best_match(match_totals(facts))
    attrs = (
        with_participation(with_role(best, season_feed), facts)
        .select(
            "name", "role", "teamName", "matchesPlayed", "matchesPlayedTeam",
            F.col("totalMapsPlayed").alias("mapsPlayed"),
            F.col("totalTeamMapsPlayed").alias("mapsPlayedTeam"),
        )
        .distinct()
    )
    rows = with_owner(attrs.join(season_totals(best), "name"), rosters)
    return rows.select(*SEASON_REPORT_COLUMNS).distinct()


HERO_DETAIL_COLUMNS = [
    "name", "role", "teamName", "abbrev", "contest", "game", "tag", "hero", "points",
    "eliminations", "damage", "healing", "deaths", "matchesPlayed", "matchesPlayedTeam",
    "totalMapsPlayed", "totalTeamMapsPlayed", "player", "fantasyTeam", "percentPlayedTotal",
    "playedMaps", "totalMaps", "percentPlay", "main",
]


def hero_detail_report(
    facts: DataFrame, schedule: DataFrame, season_feed: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Every hero fact of a known team, enriched; equal rows all stay.

    What a fact gains depends on its player, team, week and match alone.  It is therefore
    gathered once for each of these, and the far more numerous facts are joined to the
    result in one step.
    """
    rows = known_team_facts(facts).withColumn("abbrev", or_free_agent("abbrev"))
    weeks = with_participation(with_role(rows.select("name", "teamName", "tag").distinct(), season_feed), facts)
    weeks = with_main(with_owner(with_week_share(weeks, facts), rosters), facts)
    matches = with_contest(rows.select("name", "teamName", "tag", "matchID").distinct(), schedule)
    gained = join_null_safe(matches, weeks, ["name", "teamName", "tag"])
    return join_null_safe(rows, gained, ["name", "teamName", "tag", "matchID"]).select(*HERO_DETAIL_COLUMNS)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """An inner join on ``keys`` in which nulls match each other, as for matches without a week."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    matching = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(right, matching).drop(*[f"_{k}" for k in keys])


SUMMARY_COLUMNS = [
    "name", "role", "team", "minutes_played", "matchesPlayed", "matchesPlayedTeam",
    "mapsPlayed", "mapsPlayedTeam", "points10m", "totalPoints", "eliminations_avg_per_10m",
    "healing_avg_per_10m", "hero_damage_avg_per_10m", "ultimates_earned_avg_per_10m",
    "deaths_avg_per_10m", "final_blows_avg_per_10m", "player", "fantasyTeam",
]


def season_summary_report(
    season_feed: DataFrame, facts: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Season feed rates and points for players with facts of a known team,
    with match and map counts of the player and of the team abbreviation."""
    known = known_team_facts(facts)
    players = match_and_map_counts(known, ["name"], "matchesPlayed", "mapsPlayed")
    teams = match_and_map_counts(
        known.where(F.col("abbrev").isNotNull()), ["abbrev"], "matchesPlayedTeam",
        "mapsPlayedTeam",
    ).withColumnRenamed("abbrev", "team")
    season = scored_season(season_feed).withColumn("role", or_free_agent("role"))
    rows = season.join(players, "name").join(teams, "team")
    return with_owner(rows, rosters).select(*SUMMARY_COLUMNS)


# Reference SQL (DuckDB).

REPORTS_CTE = (
    PARTICIPATION_CTE
    + """,
roles AS (SELECT upper(name) AS name, role FROM season_feed),
owner_lines AS (SELECT upper(player) AS player, fantasyTeam FROM rosters),
labels AS (SELECT id AS matchID, contest FROM schedule),
weekly_report AS (
  SELECT b.name, coalesce(r.role, 'FreeAgent') AS role, b.tag, b.teamName,
    coalesce(l.contest, 'FreeAgent') AS contest, pp.matchesPlayed, tp.matchesPlayedTeam,
    pp.mapsPlayed AS totalMapsPlayed, tp.mapsPlayedTeam AS totalTeamMapsPlayed,
    b.points, b.eliminations, b.damage, b.healing,
    coalesce(o.player, 'FreeAgent') AS player, coalesce(o.fantasyTeam, 'FreeAgent') AS fantasyTeam,
    pp.mapsPlayed / tp.mapsPlayedTeam AS percentPlayedTotal,
    ws.playedMaps, ws.totalMaps, ws.percentPlay, m.main
  FROM weekly_best b
  LEFT JOIN roles r ON r.name = b.name
  LEFT JOIN labels l ON l.matchID = b.matchID
  JOIN player_part pp ON pp.name = b.name
  JOIN team_part tp ON tp.teamName = b.teamName
  LEFT JOIN week_share ws ON ws.name = b.name AND ws.teamName = b.teamName AND ws.tag = b.tag
  LEFT JOIN owner_lines o ON o.player = b.name
  LEFT JOIN mains m ON m.name = b.name AND m.tag = b.tag
)"""
)

WEEKLY_FANTASY_REPORT_SQL = f"WITH {REPORTS_CTE} SELECT * FROM weekly_report"

SEASON_FANTASY_REPORT_SQL = f"""WITH {REPORTS_CTE},
attrs AS (
  SELECT DISTINCT name, role, teamName, matchesPlayed, matchesPlayedTeam,
    totalMapsPlayed AS mapsPlayed, totalTeamMapsPlayed AS mapsPlayedTeam
  FROM weekly_report
)
SELECT DISTINCT a.name, a.role, a.teamName, a.matchesPlayed, a.matchesPlayedTeam, a.mapsPlayed,
  a.mapsPlayedTeam, s.points, s.eliminations, s.damage, s.healing,
  coalesce(o.player, 'FreeAgent') AS player, coalesce(o.fantasyTeam, 'FreeAgent') AS fantasyTeam
FROM attrs a JOIN season_totals s ON s.name = a.name
LEFT JOIN owner_lines o ON o.player = a.name"""

HERO_DETAIL_REPORT_SQL = f"""WITH {REPORTS_CTE}
SELECT f.name, coalesce(r.role, 'FreeAgent') AS role, f.teamName,
  coalesce(f.abbrev, 'FreeAgent') AS abbrev, coalesce(l.contest, 'FreeAgent') AS contest,
  f.game, f.tag, f.hero, f.points, f.eliminations, f.damage, f.healing, f.deaths,
  pp.matchesPlayed, tp.matchesPlayedTeam, pp.mapsPlayed AS totalMapsPlayed,
  tp.mapsPlayedTeam AS totalTeamMapsPlayed,
  coalesce(o.player, 'FreeAgent') AS player, coalesce(o.fantasyTeam, 'FreeAgent') AS fantasyTeam,
  pp.mapsPlayed / tp.mapsPlayedTeam AS percentPlayedTotal,
  ws.playedMaps, ws.totalMaps, ws.percentPlay, m.main
FROM known f
LEFT JOIN roles r ON r.name = f.name
LEFT JOIN labels l ON l.matchID = f.matchID
JOIN player_part pp ON pp.name = f.name
JOIN team_part tp ON tp.teamName = f.teamName
LEFT JOIN week_share ws ON ws.name = f.name AND ws.teamName = f.teamName AND ws.tag = f.tag
LEFT JOIN owner_lines o ON o.player = f.name
LEFT JOIN mains m ON m.name = f.name AND m.tag = f.tag"""

SEASON_SCORES_CTE = """
season AS (
  SELECT * REPLACE (upper(name) AS name),
    eliminations_avg_per_10m * 0.5 + healing_avg_per_10m / 1000.0 + hero_damage_avg_per_10m / 1000.0
      AS points10m,
    time_played_total / 60.0 AS minutes_played
  FROM season_feed
),
season_scores AS (
  SELECT s.deaths_avg_per_10m, s.eliminations_avg_per_10m, s.final_blows_avg_per_10m,
    s.healing_avg_per_10m, s.hero_damage_avg_per_10m, s.name, s.playerId,
    coalesce(s.role, 'FreeAgent') AS role, s.team, s.teamId, s.time_played_total,
    s.ultimates_earned_avg_per_10m, coalesce(d.fantasy_team, 'FreeAgent') AS "Fantasy Team",
    s.points10m, s.minutes_played, s.points10m * (s.minutes_played / 10.0) AS totalPoints
  FROM season s LEFT JOIN draft_picks d ON d.player = s.name
)"""

SEASON_SCORES_SQL = f"WITH {SEASON_SCORES_CTE} SELECT * FROM season_scores"

SEASON_SUMMARY_REPORT_SQL = f"""WITH {REPORTS_CTE}, {SEASON_SCORES_CTE},
name_counts AS (
  SELECT name, count(DISTINCT matchID) AS matchesPlayed, count(DISTINCT (matchID, game)) AS mapsPlayed
  FROM known GROUP BY name
),
abbrev_counts AS (
  SELECT abbrev, count(DISTINCT matchID) AS matchesPlayedTeam,
    count(DISTINCT (matchID, game)) AS mapsPlayedTeam
  FROM known WHERE abbrev IS NOT NULL GROUP BY abbrev
)
SELECT s.name, coalesce(s.role, 'FreeAgent') AS role, s.team, s.minutes_played, n.matchesPlayed,
  a.matchesPlayedTeam, n.mapsPlayed, a.mapsPlayedTeam, s.points10m,
  s.points10m * (s.minutes_played / 10.0) AS totalPoints,
  s.eliminations_avg_per_10m, s.healing_avg_per_10m, s.hero_damage_avg_per_10m,
  s.ultimates_earned_avg_per_10m, s.deaths_avg_per_10m, s.final_blows_avg_per_10m,
  coalesce(o.player, 'FreeAgent') AS player, coalesce(o.fantasyTeam, 'FreeAgent') AS fantasyTeam
FROM season s JOIN name_counts n ON n.name = s.name JOIN abbrev_counts a ON a.abbrev = s.team
LEFT JOIN owner_lines o ON o.player = s.name"""
