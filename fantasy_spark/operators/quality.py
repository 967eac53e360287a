"""Data-quality checks of the landed sources.

They explain what the fact table silently leaves out: map documents it does not
use, completed maps without a document, documents that landed late, owner-list
handles that match no season player, owner disagreements between the draft and
the rosters, and ids one source references but another lacks.  Each check
aggregates before it joins, so a re-polled map or a hot key is a single row by
the time it meets the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import normalize_name
from fantasy_spark.operators.schedule import SCHEDULE_CTE

MICROS_PER_HOUR = 3_600_000_000


def unused_map_docs(map_docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every landed poll that the facts do not use, or use but received more
    than once, with the first reason that applies and its number of copies.

    Reasons: ``unknown_match`` (no schedule row), ``map_not_completed`` (map
    number outside 1..games), ``superseded`` (a later poll of the map exists),
    ``duplicate`` (the used poll's extra copies).
    """
    polls = map_docs.groupBy("esports_match_id", "game_number", "fetched_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    latest = polls.groupBy("esports_match_id", "game_number").agg(
        F.max("fetched_at").alias("latest")
    )
    games = schedule.select(F.col("id").alias("esports_match_id"), "games")
    g = F.col("game_number")
    reason = (
        F.when(F.col("games").isNull(), F.lit("unknown_match"))
        .when((g < 1) | (g > F.col("games")), F.lit("map_not_completed"))
        .when(F.col("fetched_at") < F.col("latest"), F.lit("superseded"))
        .when(F.col("n") > 1, F.lit("duplicate"))
    )
    return (
        polls.join(latest, ["esports_match_id", "game_number"])
        .join(games, "esports_match_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "esports_match_id", "game_number", "fetched_at", "reason",
            F.when(F.col("reason") == "duplicate", F.col("n") - 1).otherwise(F.col("n")).alias(
                "copies"
            ),
        )
    )


def missing_map_docs(map_docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Completed maps for which no document landed."""
    landed = map_docs.select(
        F.col("esports_match_id").alias("matchID"), F.col("game_number").alias("game")
    ).distinct()
    return manifest.join(landed, ["matchID", "game"], "left_anti").select("matchID", "game", "tag")


def match_starts(match_feed: DataFrame) -> DataFrame:
    """``esports_match_id, startDate`` of every match with a known start.

    Copies of a feed record are whole copies, so only the two needed columns are read
    and made distinct.
    """
    return (
        match_feed.select(F.col("id").alias("esports_match_id"), "startDate")
        .where(F.col("startDate").isNotNull())
        .distinct()
    )


def landing_delay() -> Column:
    """Microseconds from a match's start to the landing of its document."""
    return F.unix_micros("fetched_at") - F.col("startDate") * F.lit(1000)


def late_map_docs(map_docs: DataFrame, match_feed: DataFrame, hours: float = 24) -> DataFrame:
    """Documents that landed more than ``hours`` after their match started;
    every landed row counts, repeats included."""
    delay = landing_delay()
    return (
        map_docs.select("esports_match_id", "game_number", "fetched_at")
        .join(match_starts(match_feed), "esports_match_id")
        .where(delay > F.lit(hours * MICROS_PER_HOUR))
        .select(
            "esports_match_id", "game_number", "fetched_at",
            (delay / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours"),
        )
    )


def unmatched_owner_names(
    draft_picks: DataFrame, rosters: DataFrame, season_feed: DataFrame
) -> DataFrame:
    """Draft and roster lines whose handle matches no season player.

    Draft handles are compared as written, roster handles upper-cased, both
    against upper-cased season names and without trimming.
    """
    names = season_feed.select(normalize_name("name").alias("_key")).distinct()
    draft = draft_picks.join(names, draft_picks["player"] == names["_key"], "left_anti").select(
        F.lit("draft").alias("source"), "player", F.col("fantasy_team").alias("owner")
    )
    roster = rosters.join(names, normalize_name(rosters["player"]) == names["_key"], "left_anti").select(
        F.lit("rosters").alias("source"), "player", F.col("fantasyTeam").alias("owner")
    )
    return draft.unionByName(roster).groupBy("source", "player", "owner").agg(
        F.count(F.lit(1)).alias("lines")
    )


def owner_list_entries(draft_picks: DataFrame, rosters: DataFrame, match_stages: DataFrame) -> DataFrame:
    """What the hand-kept lists say: ``list, entry, label`` and the number of ``lines`` that say so.

    A draft or roster line names a player and an owner, a calendar line a match and a week.
    """
    lists = {
        "draft": draft_picks.select("player", "fantasy_team"),
        "rosters": rosters.select("player", "fantasyTeam"),
        "calendar": match_stages.select(F.col("id").cast("string"), "tag"),
    }
    named = [df.toDF("entry", "label").select(F.lit(name).alias("list"), "entry", "label") for name, df in lists.items()]
    return reduce(DataFrame.unionByName, named).groupBy("list", "entry", "label").agg(F.count(F.lit(1)).alias("lines"))


def owner_conflicts(draft_picks: DataFrame, rosters: DataFrame) -> DataFrame:
    """Players whose draft owner differs from a current roster owner; owner
    labels compare exactly, so a label differing in case is a conflict."""
    r = rosters.select(
        normalize_name("player").alias("player"), F.col("fantasyTeam").alias("roster_owner")
    )
    d = draft_picks.select("player", F.col("fantasy_team").alias("draft_owner"))
    return (
        d.join(r, "player")
        .where(F.col("draft_owner") != F.col("roster_owner"))
        .select("player", "draft_owner", "roster_owner")
        .distinct()
    )


def feed_gaps(
    map_docs: DataFrame,
    match_feed: DataFrame,
    match_stages: DataFrame,
    player_feed: DataFrame,
    team_feed: DataFrame,
) -> DataFrame:
    """Ids referenced by one source and missing from the one that should
    describe them, with the number of referencing rows or elements."""

    def counted(df: DataFrame, id_col: str) -> DataFrame:
        return df.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("refs")
        )

    def missing(refs: DataFrame, known: DataFrame, kind: str) -> DataFrame:
        return refs.join(known, "id", "left_anti").select(F.lit(kind).alias("kind"), "id", "refs")

    feed_ids = match_feed.select("id").distinct()
    stage_ids = match_stages.select("id").distinct()
    players_in_docs = map_docs.select(F.explode("teams").alias("t")).select(
        F.explode("t.players").alias("p")
    ).select(F.col("p.esports_player_id").alias("pid"))
    members = player_feed.select(F.explode("teams").alias("m")).select(
        F.col("m.team.id").alias("tid")
    )
    team_ids = team_feed.select(F.col("competitor.id").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()
    return (
        missing(counted(match_feed, "id"), stage_ids, "match_not_in_calendar")
        .unionByName(missing(counted(match_stages, "id"), feed_ids, "calendar_not_in_feed"))
        .unionByName(
            missing(counted(players_in_docs, "pid"), player_feed.select("id").distinct(), "unknown_player")
        )
        .unionByName(missing(counted(members, "tid"), team_ids, "unknown_team"))
    )


# Reference SQL (DuckDB).

UNUSED_MAP_DOCS_SQL = f"""WITH {SCHEDULE_CTE},
polls AS (
  SELECT esports_match_id, game_number, fetched_at, count(*) AS n FROM map_docs
  GROUP BY esports_match_id, game_number, fetched_at
),
tagged AS (
  SELECT p.*, max(p.fetched_at) OVER (PARTITION BY p.esports_match_id, p.game_number) AS latest,
    s.games
  FROM polls p LEFT JOIN schedule s ON s.id = p.esports_match_id
),
reasons AS (
  SELECT *, CASE
    WHEN games IS NULL THEN 'unknown_match'
    WHEN game_number < 1 OR game_number > games THEN 'map_not_completed'
    WHEN fetched_at < latest THEN 'superseded'
    WHEN n > 1 THEN 'duplicate' END AS reason
  FROM tagged
)
SELECT esports_match_id, game_number, fetched_at, reason,
  CASE WHEN reason = 'duplicate' THEN n - 1 ELSE n END AS copies
FROM reasons WHERE reason IS NOT NULL"""

MISSING_MAP_DOCS_SQL = f"""WITH {SCHEDULE_CTE}
SELECT m.matchID, m.game, m.tag FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM map_docs d
                  WHERE d.esports_match_id = m.matchID AND d.game_number = m.game)"""

LATE_MAP_DOCS_SQL = """
WITH starts AS (SELECT DISTINCT id, startDate FROM match_feed WHERE startDate IS NOT NULL)
SELECT d.esports_match_id, d.game_number, d.fetched_at,
  (epoch_us(d.fetched_at) - s.startDate * 1000) / 3600000000.0 AS delay_hours
FROM map_docs d JOIN starts s ON s.id = d.esports_match_id
WHERE epoch_us(d.fetched_at) - s.startDate * 1000 > 24 * 3600000000"""

UNMATCHED_OWNER_NAMES_SQL = """
WITH names AS (SELECT DISTINCT upper(name) AS k FROM season_feed),
l AS (
  SELECT 'draft' AS source, player, fantasy_team AS owner FROM draft_picks
  WHERE player NOT IN (SELECT k FROM names)
  UNION ALL
  SELECT 'rosters' AS source, player, fantasyTeam AS owner FROM rosters
  WHERE upper(player) NOT IN (SELECT k FROM names)
)
SELECT source, player, owner, count(*) AS lines FROM l GROUP BY source, player, owner"""

OWNER_CONFLICTS_SQL = """
SELECT DISTINCT d.player, d.fantasy_team AS draft_owner, r.fantasyTeam AS roster_owner
FROM draft_picks d JOIN rosters r ON d.player = upper(r.player)
WHERE d.fantasy_team <> r.fantasyTeam"""

FEED_GAPS_SQL = """
WITH doc_players AS (
  SELECT p.esports_player_id AS id FROM (
    SELECT unnest(t.players) AS p FROM (SELECT unnest(teams) AS t FROM map_docs))
),
members AS (
  SELECT m.team.id AS id FROM (SELECT unnest(teams) AS m FROM player_feed)
)
SELECT 'match_not_in_calendar' AS kind, id, count(*) AS refs FROM match_feed
WHERE id NOT IN (SELECT id FROM match_stages) GROUP BY id
UNION ALL
SELECT 'calendar_not_in_feed', id, count(*) FROM match_stages
WHERE id NOT IN (SELECT id FROM match_feed) GROUP BY id
UNION ALL
SELECT 'unknown_player', id, count(*) FROM doc_players
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM player_feed) GROUP BY id
UNION ALL
SELECT 'unknown_team', id, count(*) FROM members
WHERE id IS NOT NULL AND id NOT IN (SELECT competitor.id FROM team_feed WHERE competitor.id IS NOT NULL)
GROUP BY id"""


OWNER_LIST_ENTRIES_SQL = """
SELECT list, entry, label, count(*) AS lines FROM (
  SELECT 'draft' AS list, player AS entry, fantasy_team AS label FROM draft_picks
  UNION ALL SELECT 'rosters', player, fantasyTeam FROM rosters
  UNION ALL SELECT 'calendar', CAST(id AS VARCHAR), tag FROM match_stages)
GROUP BY list, entry, label"""
