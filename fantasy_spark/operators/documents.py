"""Map stat documents: current poll per map, stat lines, the wide pivot and
the central scored hero fact table.

Plan shape at scale: the documents are hash-partitioned by ``(matchID, game)`` and
only then reduced to one row per map by a ``max_by`` aggregate.  Nested rows are
aggregated by sorting, and a compressed file holds many times its size in rows, so
sorting them where they are read would take memory in proportion to the file.  The join
to the manifest of completed maps, the four generators and the pivot aggregate
all keep that partitioning, so documents cross the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import SCORED_STATS, hero_points, normalize_name
from fantasy_spark.operators.schedule import (
    SCHEDULE_CTE,
    TEAM_DIRECTORY_CTE,
    map_manifest,
    match_schedule,
    played_matches,
    player_team_memberships,
)

FACT_COLUMNS = [
    "playerID",
    "matchID",
    "game",
    "hero",
    "eliminations",
    "damage",
    "healing",
    "deaths",
    "points",
    "name",
    "teamID",
    "teamName",
    "abbrev",
    "tag",
]


def by_map(map_docs: DataFrame) -> DataFrame:
    """The documents with all polls of a map in one partition.

    The number of partitions is named, so that adaptive execution does not merge them.  It
    goes by compressed size, and documents take about ten times that when they are sorted.
    """
    partitions = int(map_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_docs.repartition(partitions, "esports_match_id", "game_number")


def latest_map_docs(map_docs: DataFrame) -> DataFrame:
    """Current document of every landed map, whatever the schedule says, with
    the number of polls (exact repeats included)."""
    return by_map(map_docs).groupBy("esports_match_id", "game_number").agg(
        F.max_by(F.struct("fetched_at", "teams"), "fetched_at").alias("d"),
        F.count(F.lit(1)).alias("polls"),
    ).select("esports_match_id", "game_number", "d.fetched_at", "d.teams", "polls")


def only_stats(map_docs: DataFrame, stats: Sequence[str]) -> DataFrame:
    """The documents with only those stat entries that the wide form of ``stats`` needs.

    A hero with other stats alone keeps one entry, since it still counts as played: one
    with a name if there is any.  Documents are much smaller so, and are best cut down
    before they are sorted or sent.
    """

    def has_value(entry: Column) -> Column:
        return entry["value"].isNotNull()

    def is_named(entry: Column) -> Column:
        return has_value(entry) & entry["name"].isNotNull()

    def is_listed(entry: Column) -> Column:
        return is_named(entry) & entry["name"].isin(*stats)

    def needed(entries: Column) -> Column:
        other = F.slice(F.concat(F.filter(entries, is_named), F.filter(entries, has_value)), 1, 1)
        return F.when(F.exists(entries, is_listed), F.filter(entries, is_listed)).otherwise(other)

    def hero(h: Column) -> Column:
        return F.struct(h["name"].alias("name"), needed(h["stats"]).alias("stats"))

    def player(p: Column) -> Column:
        return F.struct(p["esports_player_id"].alias("esports_player_id"), F.transform(p["heroes"], hero).alias("heroes"))

    def team(t: Column) -> Column:
        return F.struct(t["esports_team_id"].alias("esports_team_id"), F.transform(t["players"], player).alias("players"))

    return map_docs.withColumn("teams", F.transform("teams", team))


def current_docs(map_docs: DataFrame, stats: Sequence[str] | None = None) -> DataFrame:
    """Latest poll per map as ``matchID, game, fetched_at, teams``; see ``only_stats`` for ``stats``."""
    polls = only_stats(map_docs, stats) if stats else map_docs
    return by_map(polls).groupBy(
        F.col("esports_match_id").alias("matchID"), F.col("game_number").alias("game")
    ).agg(F.max_by(F.struct("fetched_at", "teams"), "fetched_at").alias("d")).select(
        "matchID", "game", "d.fetched_at", "d.teams"
    )


def completed_docs(map_docs: DataFrame, manifest: DataFrame, stats: Sequence[str] | None = None) -> DataFrame:
    """The current document of each completed map, with the map's ``tag``.

    Maps without a document add nothing; documents of maps outside the
    manifest (a sixth map, a match not concluded) are left out.  With ``stats``, heroes
    keep only the entries that the wide form of these stats needs.
    """
    return current_docs(map_docs, stats).join(manifest, ["matchID", "game"])


def hero_stat_lines(docs: DataFrame, carry: Sequence[str] = ("tag",)) -> DataFrame:
    """One row per stat entry of the given documents, under teams, players and
    heroes; entries without a value are dropped, other nulls stay.

    ``docs`` has ``matchID, game, teams``; those columns of ``carry`` that it has are
    carried through.
    """
    keep = ["matchID", "game", *(c for c in carry if c in docs.columns)]
    teams = docs.select(*keep, F.explode("teams").alias("t"))
    players = teams.select(
        *keep, F.col("t.esports_team_id").alias("teamID"), F.explode("t.players").alias("p")
    )
    heroes = players.select(
        *keep, "teamID", F.col("p.esports_player_id").alias("playerID"),
        F.explode("p.heroes").alias("h"),
    )
    stats = heroes.select(
        *keep, "teamID", "playerID", F.col("h.name").alias("hero"),
        F.explode("h.stats").alias("s"),
    )
    return stats.select(
        *keep, "teamID", "playerID", "hero",
        F.col("s.name").alias("stat"), F.col("s.value").alias("value"),
    ).where(F.col("value").isNotNull())


LINE_COLUMNS = ["matchID", "game", "teamID", "playerID", "hero", "stat", "value"]


def hero_stat_pivot(
    lines: DataFrame, stats: Sequence[str] = SCORED_STATS, carry: Sequence[str] = ("tag",)
) -> DataFrame:
    """Wide stats per ``(playerID, matchID, game, hero)``.

    Each listed stat is the mean of the values of exactly that name, 0 if the
    hero has none; a hero with only unlisted stats still gets a row of zeros.
    A conditional ``avg`` per stat needs one shuffle (a ``pivot`` needs two)
    and fixes the schema without a discovery job.  Columns of ``carry`` that are
    present are kept as further keys.
    """
    keys = ["playerID", "matchID", "game", "hero", *(c for c in carry if c in lines.columns)]
    valid = lines.where(
        F.col("playerID").isNotNull() & F.col("hero").isNotNull() & F.col("stat").isNotNull()
    )
    return valid.groupBy(*keys).agg(
        *[
            F.coalesce(F.avg(F.when(F.col("stat") == F.lit(s), F.col("value"))), F.lit(0.0)).alias(s)
            for s in stats
        ]
    )


def fact_players(player_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """Distinct player-team rows the facts repeat over: ``playerID, name,
    teamID, teamName, abbrev`` with the handle upper-cased.

    Making this small dimension distinct is what makes fact rows distinct: the
    wide rows are unique per player, match, map and hero, so no ``distinct``
    over the large fact table is needed.
    """
    return player_team_memberships(player_feed, team_feed).select(
        "playerID", normalize_name("name").alias("name"), "teamID", "teamName", "abbrev"
    ).distinct()


def wide_points() -> Column:
    """Fantasy points of one row of the wide stats."""
    return hero_points(F.col("eliminations"), F.col("damage"), F.col("healing"))


def score_facts(wide: DataFrame, players: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Attaches players and teams to wide stats and scores each row; keeps the columns of ``carry``."""
    return wide.join(players, "playerID").select(
        "playerID", "matchID", "game", "hero", "eliminations", "damage", "healing", "deaths",
        wide_points().alias("points"), "name", "teamID", "teamName", "abbrev", "tag", *carry,
    )


def hero_facts_from(
    map_docs: DataFrame, manifest: DataFrame, player_feed: DataFrame, team_feed: DataFrame
) -> DataFrame:
    """Hero facts from documents and an explicit manifest of completed maps."""
    wide = hero_stat_pivot(hero_stat_lines(completed_docs(map_docs, manifest, SCORED_STATS)))
    return score_facts(wide, fact_players(player_feed, team_feed))


def hero_facts(
    map_docs: DataFrame,
    match_feed: DataFrame,
    match_details: DataFrame,
    match_stages: DataFrame,
    player_feed: DataFrame,
    team_feed: DataFrame,
) -> DataFrame:
    """The central scored fact table.

    One row per player, match, map, hero and team membership, from the latest
    document of each completed map; ``points`` scores eliminations, damage and
    healing; ``tag`` is the match's league week.
    """
    manifest = map_manifest(played_matches(match_schedule(match_feed, match_details, match_stages)))
    return hero_facts_from(map_docs, manifest, player_feed, team_feed)


# Reference SQL (DuckDB).

LATEST_MAP_DOCS_SQL = """
SELECT esports_match_id, game_number, fetched_at, teams, polls FROM (
  SELECT *, row_number() OVER (PARTITION BY esports_match_id, game_number ORDER BY fetched_at DESC) AS rn,
    count(*) OVER (PARTITION BY esports_match_id, game_number) AS polls
  FROM map_docs) WHERE rn = 1
"""

LINES_CTE = (
    SCHEDULE_CTE
    + """,
docs AS (
  SELECT m.matchID, m.game, m.tag, d.teams FROM (
    SELECT esports_match_id, game_number, teams,
      row_number() OVER (PARTITION BY esports_match_id, game_number ORDER BY fetched_at DESC) AS rn
    FROM map_docs) d
  JOIN manifest m ON m.matchID = d.esports_match_id AND m.game = d.game_number
  WHERE d.rn = 1
),
t_level AS (SELECT matchID, game, tag, unnest(teams) AS t FROM docs),
p_level AS (SELECT matchID, game, tag, t.esports_team_id AS teamID, unnest(t.players) AS p FROM t_level),
h_level AS (SELECT matchID, game, tag, teamID, p.esports_player_id AS playerID, unnest(p.heroes) AS h FROM p_level),
lines AS (
  SELECT matchID, game, tag, teamID, playerID, hero, s.name AS stat, s.value AS value FROM (
    SELECT matchID, game, tag, teamID, playerID, h.name AS hero, unnest(h.stats) AS s FROM h_level)
  WHERE s.value IS NOT NULL
)"""
)

PIVOT_CTE = (
    LINES_CTE
    + """,
wide AS (
  SELECT playerID, matchID, game, hero, tag,
    coalesce(avg(value) FILTER (WHERE stat = 'eliminations'), 0) AS eliminations,
    coalesce(avg(value) FILTER (WHERE stat = 'damage'), 0) AS damage,
    coalesce(avg(value) FILTER (WHERE stat = 'healing'), 0) AS healing,
    coalesce(avg(value) FILTER (WHERE stat = 'deaths'), 0) AS deaths
  FROM lines WHERE playerID IS NOT NULL AND hero IS NOT NULL AND stat IS NOT NULL
  GROUP BY playerID, matchID, game, hero, tag
)"""
)

HERO_FACTS_CTE = (
    PIVOT_CTE
    + ","
    + TEAM_DIRECTORY_CTE
    + """,
facts AS (
  SELECT DISTINCT w.playerID, w.matchID, w.game, w.hero, w.eliminations, w.damage, w.healing,
    w.deaths, w.eliminations * 0.5 + w.damage / 1000.0 + w.healing / 1000.0 AS points,
    upper(m.name) AS name, m.teamID, m.teamName, m.abbrev, w.tag
  FROM wide w JOIN memberships m ON m.playerID = w.playerID
),
known AS (SELECT * FROM facts WHERE teamName IS NOT NULL)"""
)

HERO_STAT_LINES_SQL = (
    f"WITH {LINES_CTE} SELECT matchID, game, teamID, playerID, hero, stat, value FROM lines"
)

HERO_STAT_PIVOT_SQL = (
    f"WITH {PIVOT_CTE} SELECT playerID, matchID, game, hero, eliminations, damage, healing, deaths "
    "FROM wide"
)

HERO_FACTS_SQL = f"WITH {HERO_FACTS_CTE} SELECT {', '.join(FACT_COLUMNS)} FROM facts"
