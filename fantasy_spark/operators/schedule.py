"""Schedule, match detail and team dimension operators.

The schedule feed, the per-match detail polls and the league calendar are
joined into one row per calendar match.  Detail polls repeat; the latest poll
of a match (greatest ``fetched_at``) is its current state.  It is picked with a
``max_by`` aggregate, which combines map-side, so a match polled thousands of
times costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import contest_label, match_time


def distinct_feed(match_feed: DataFrame) -> DataFrame:
    """Schedule feed records with re-delivered copies removed.

    Records sharing an id are whole copies, so a hash ``distinct`` over the row
    is exact and combines map-side.
    """
    return match_feed.distinct()


def match_ids(match_feed: DataFrame) -> DataFrame:
    """Distinct match ids listed by the schedule feed."""
    return match_feed.select("id").distinct()


def match_competitors(match_feed: DataFrame) -> DataFrame:
    """One row per competitor entry of each match, with its 0-based position.

    Null entries keep a row with null fields; an empty or null list gives none.
    """
    return distinct_feed(match_feed).select(
        F.col("id").alias("matchID"),
        "startDate",
        F.posexplode("competitors").alias("pos", "c"),
    ).select(
        "matchID",
        "startDate",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.id").alias("teamID"),
        F.col("c.name").alias("name"),
        F.col("c.abbreviatedName").alias("abbrev"),
    )


def _first_two(feed: DataFrame) -> DataFrame:
    """The competitors at positions 0 and 1 of each match, by array position.

    ``get`` returns null past the end, so a one-competitor match pairs with
    nothing instead of borrowing a name from the next match.
    """
    return feed.select(
        "id",
        "startDate",
        F.get("competitors", 0).alias("c1"),
        F.get("competitors", 1).alias("c2"),
    )


def match_contest_labels(match_feed: DataFrame) -> DataFrame:
    """Per match, the 'A vs. B' label from its first two competitors."""
    return _first_two(distinct_feed(match_feed)).select(
        "id",
        F.col("c1.name").alias("team1"),
        F.col("c2.name").alias("team2"),
        contest_label(F.col("c1.name"), F.col("c2.name")).alias("contest"),
    )


def latest_details(match_details: DataFrame) -> DataFrame:
    """The current detail poll of each match: ``matchID, fetched_at, scores, games``.

    Polls sharing a match and ``fetched_at`` are copies, so any of them is the
    latest.
    """
    return match_details.groupBy(F.col("id").alias("matchID")).agg(
        F.max_by(F.struct("fetched_at", "scores", "games"), "fetched_at").alias("d")
    ).select("matchID", "d.fetched_at", "d.scores", "d.games")


def completed_maps(games: str = "games") -> "F.Column":
    """Number of completed maps of a detail poll's ``games`` list.

    0 if the list is null or empty or any state is exactly ``PENDING`` (a null
    state is not pending); otherwise the greatest map number, so maps 1 and 3
    give 3.
    """
    g = F.col(games)
    pending = F.exists(g, lambda x: x["state"].eqNullSafe(F.lit("PENDING")))
    highest = F.array_max(F.transform(g, lambda x: x["number"]))
    return (
        F.when(g.isNull() | (F.size(g) <= 0) | pending, F.lit(0))
        .otherwise(F.coalesce(highest, F.lit(0)))
        .cast("int")
    )


def completed_games(match_details: DataFrame) -> DataFrame:
    """Per match with detail polls, the completed maps of its latest poll."""
    return latest_details(match_details).select("matchID", completed_maps().alias("games"))


def match_scores(match_details: DataFrame) -> DataFrame:
    """Per match, each competitor's map wins from the latest detail poll."""
    return latest_details(match_details).select(
        "matchID", F.posexplode("scores").alias("pos", "s")
    ).select("matchID", F.col("pos").cast("int").alias("pos"), F.col("s.value").alias("value"))


def match_games(match_details: DataFrame) -> DataFrame:
    """Per match, each map of the latest detail poll with its number and state."""
    return latest_details(match_details).select(
        "matchID", F.explode("games").alias("g")
    ).select("matchID", F.col("g.number").alias("number"), F.col("g.state").alias("state"))


SCHEDULE_COLUMNS = ["id", "startDate", "contest", "date", "stage", "week", "tag", "games"]


def schedule_with_competitors(
    match_feed: DataFrame, match_details: DataFrame, match_stages: DataFrame
) -> DataFrame:
    """Calendar matches with their label, time, week, completed maps, the
    first two competitors (``c1``, ``c2``) and the latest scores."""
    detail = latest_details(match_details).select(
        F.col("matchID").alias("id"), completed_maps().alias("games"), "scores"
    )
    return (
        _first_two(distinct_feed(match_feed))
        .join(match_stages, "id")
        .join(detail, "id", "left")
        .select(
            "id",
            "startDate",
            contest_label(F.col("c1.name"), F.col("c2.name")).alias("contest"),
            match_time("startDate").alias("date"),
            "stage",
            "week",
            "tag",
            F.coalesce("games", F.lit(0)).alias("games"),
            "c1",
            "c2",
            "scores",
        )
    )


def match_schedule(
    match_feed: DataFrame, match_details: DataFrame, match_stages: DataFrame
) -> DataFrame:
    """One row per match in both the feed and the calendar, with its contest
    label, UTC start time, league week and number of completed maps."""
    return schedule_with_competitors(match_feed, match_details, match_stages).select(
        *SCHEDULE_COLUMNS
    )


def sort_matches(schedule: DataFrame) -> DataFrame:
    """The schedule in match id order, as it is shown and stored: each stored file then
    holds a range of ids, so a lookup by id reads few of them."""
    return schedule.orderBy("id")


def played_matches(schedule: DataFrame) -> DataFrame:
    """Schedule rows with at least one completed map."""
    return schedule.where(F.col("games") > 0)


def map_manifest(played: DataFrame) -> DataFrame:
    """Maps 1..games of every played match: the maps whose documents count.

    Must follow ``played_matches``: ``sequence(1, 0)`` counts down.
    """
    return played.select(
        F.col("id").alias("matchID"),
        F.explode(F.sequence(F.lit(1), F.col("games"))).alias("game"),
        "tag",
    )


def team_directory(team_feed: DataFrame) -> DataFrame:
    """Flat, distinct pro team records: ``teamID, teamName, abbrev``."""
    return team_feed.select(
        F.col("competitor.id").alias("teamID"),
        F.col("competitor.name").alias("teamName"),
        F.col("competitor.abbreviatedName").alias("abbrev"),
    ).distinct()


def player_team_memberships(player_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """One row per player and team membership with a known team id, with the
    team's name and abbreviation (null if the team feed lacks the team)."""
    members = player_feed.select(
        F.col("id").alias("playerID"), "name", F.explode("teams").alias("m")
    ).select("playerID", "name", F.col("m.team.id").alias("teamID")).where(
        F.col("teamID").isNotNull()
    )
    return members.join(team_directory(team_feed), "teamID", "left").select(
        "playerID", "name", "teamID", "teamName", "abbrev"
    )


# Reference SQL (DuckDB) for the operators above, over the source tables
# registered as views under their own names.  Each CTE list is reused by the
# later modules.

LATEST_DETAILS_CTE = """
latest_details AS (
  SELECT id AS matchID, fetched_at, scores, games FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM match_details) WHERE rn = 1
),
completed AS (
  SELECT matchID,
    CAST(CASE
      WHEN games IS NULL OR len(games) = 0 THEN 0
      WHEN EXISTS (SELECT 1 FROM unnest(games) AS u(g) WHERE g.state = 'PENDING') THEN 0
      ELSE coalesce((SELECT max(g.number) FROM unnest(games) AS u(g)), 0)
    END AS INTEGER) AS games
  FROM latest_details
)"""

SCHEDULE_CTE = (
    LATEST_DETAILS_CTE
    + """,
feed AS (SELECT DISTINCT id, startDate, competitors FROM match_feed),
schedule AS (
  SELECT f.id, f.startDate,
    f.competitors[1].name || ' vs. ' || f.competitors[2].name AS contest,
    make_timestamp(f.startDate * 1000) AS date,
    s.stage, s.week, s.tag, coalesce(c.games, 0) AS games,
    f.competitors[1] AS c1, f.competitors[2] AS c2, d.scores
  FROM feed f JOIN match_stages s ON f.id = s.id
  LEFT JOIN completed c ON c.matchID = f.id
  LEFT JOIN latest_details d ON d.matchID = f.id
),
manifest AS (
  SELECT id AS matchID, CAST(g AS INTEGER) AS game, tag
  FROM schedule, range(1, games + 1) AS r(g) WHERE games > 0
)"""
)

COMPLETED_GAMES_SQL = f"WITH {LATEST_DETAILS_CTE} SELECT matchID, games FROM completed"

MATCH_SCHEDULE_SQL = (
    f"WITH {SCHEDULE_CTE} SELECT id, startDate, contest, date, stage, week, tag, games FROM schedule"
)

PLAYED_MATCHES_SQL = (
    f"WITH {SCHEDULE_CTE} SELECT id, startDate, contest, date, stage, week, tag, games "
    "FROM schedule WHERE games > 0"
)

MAP_MANIFEST_SQL = f"WITH {SCHEDULE_CTE} SELECT matchID, game, tag FROM manifest"

MATCH_IDS_SQL = "SELECT DISTINCT id FROM match_feed"

MATCH_COMPETITORS_SQL = """
WITH feed AS (SELECT DISTINCT id, startDate, competitors FROM match_feed)
SELECT f.id AS matchID, f.startDate, CAST(u.pos - 1 AS INTEGER) AS pos,
  f.competitors[u.pos].id AS teamID, f.competitors[u.pos].name AS name,
  f.competitors[u.pos].abbreviatedName AS abbrev
FROM feed f, unnest(generate_series(1, len(f.competitors))) AS u(pos)
"""

MATCH_CONTEST_LABELS_SQL = """
WITH feed AS (SELECT DISTINCT id, startDate, competitors FROM match_feed)
SELECT id, competitors[1].name AS team1, competitors[2].name AS team2,
  competitors[1].name || ' vs. ' || competitors[2].name AS contest
FROM feed
"""

MATCH_SCORES_SQL = f"""
WITH {LATEST_DETAILS_CTE}
SELECT d.matchID, CAST(u.pos - 1 AS INTEGER) AS pos, d.scores[u.pos].value AS value
FROM latest_details d, unnest(generate_series(1, len(d.scores))) AS u(pos)
"""

MATCH_GAMES_SQL = f"""
WITH {LATEST_DETAILS_CTE}
SELECT d.matchID, d.games[u.pos].number AS number, d.games[u.pos].state AS state
FROM latest_details d, unnest(generate_series(1, len(d.games))) AS u(pos)
"""

TEAM_DIRECTORY_CTE = """
directory AS (
  SELECT DISTINCT competitor.id AS teamID, competitor.name AS teamName,
    competitor.abbreviatedName AS abbrev
  FROM team_feed
),
memberships AS (
  SELECT m.playerID, m.name, m.teamID, d.teamName, d.abbrev FROM (
    SELECT p.id AS playerID, p.name, p.teams[u.pos].team.id AS teamID
    FROM player_feed p, unnest(generate_series(1, len(p.teams))) AS u(pos)
  ) m LEFT JOIN directory d ON d.teamID = m.teamID
  WHERE m.teamID IS NOT NULL
)"""

TEAM_DIRECTORY_SQL = f"WITH {TEAM_DIRECTORY_CTE} SELECT teamID, teamName, abbrev FROM directory"

PLAYER_TEAM_MEMBERSHIPS_SQL = (
    f"WITH {TEAM_DIRECTORY_CTE} SELECT playerID, name, teamID, teamName, abbrev FROM memberships"
)
