"""What the league's results were at an earlier time, and how they changed since.

Polls are never overwritten at the source, so every earlier state can be rebuilt: a
poll counts from the moment it lands until a newer one of the same map or match does.
``daily_run_history`` turns these spans into daily changes and adds them up, so all
days come from one pass over the documents.  ``score_corrections`` compares two states
of the same documents.  ``landing_sessions`` shows when polls were fetched at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import comparable_points, exact_sum
from fantasy_spark.operators import documents as docs
from fantasy_spark.operators.quality import MICROS_PER_HOUR, landing_delay, match_starts
from fantasy_spark.operators.schedule import SCHEDULE_CTE, completed_maps
from fantasy_spark.operators.scoring import SCORING_CTE, known_team_facts

SECONDS_PER_DAY = 86_400


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def landing_days(map_docs: DataFrame, match_details: DataFrame) -> DataFrame:
    """The UTC dates on which any document or detail poll landed, as ``day``."""
    days = [df.select(utc_day("fetched_at").alias("day")).distinct() for df in (map_docs, match_details)]
    return days[0].union(days[1]).distinct()


def _spans(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``until``: the next day with a row of the same keys; null for the last one."""
    return daily.withColumn("until", F.lead("day").over(Window.partitionBy(*keys).orderBy("day")))


def _completion_spans(match_details: DataFrame, match_stages: DataFrame, match_feed: DataFrame) -> DataFrame:
    """``matchID, tag, games, from, to``: from which day until which a match had ``games`` completed maps."""
    last = match_details.groupBy(F.col("id").alias("matchID"), utc_day("fetched_at").alias("day")).agg(
        F.max_by("games", "fetched_at").alias("games")
    )
    calendar = match_stages.join(match_feed.select("id").distinct(), "id").select(F.col("id").alias("matchID"), "tag")
    spans = _spans(last.select("matchID", "day", completed_maps().alias("games")), ["matchID"])
    return spans.where(F.col("games") > 0).join(calendar, "matchID").select(
        "matchID", "tag", "games", F.col("day").alias("from"), F.col("until").alias("to")
    )


def _player_points(map_docs: DataFrame, player_feed: DataFrame) -> DataFrame:
    """``matchID, game, day, until, players``: the points of each player in each day's last poll of a map.

    ``players`` lists ``(playerID, points)`` of the players with a team, at most the two
    sides of a map.
    """
    last = map_docs.groupBy(
        F.col("esports_match_id").alias("matchID"), F.col("game_number").alias("game"), utc_day("fetched_at").alias("day")
    ).agg(F.max_by("teams", "fetched_at").alias("teams"))
    polls = _spans(last, ["matchID", "game"])
    carry = ["day", "until"]
    wide = docs.hero_stat_pivot(docs.hero_stat_lines(polls, carry), carry=carry)
    members = player_feed.where(F.exists("teams", lambda m: m["team"]["id"].isNotNull())).select(F.col("id").alias("playerID"))
    heroes = wide.join(members, "playerID", "left_semi").select("matchID", "game", *carry, "playerID", docs.wide_points().alias("points"))
    players = heroes.groupBy("matchID", "game", *carry, "playerID").agg(F.sum(F.col("points").cast("decimal(28,10)")).alias("points"))
    return players.groupBy("matchID", "game", *carry).agg(F.collect_list(F.struct("playerID", "points")).alias("players"))


def daily_run_history(
    map_docs: DataFrame,
    match_feed: DataFrame,
    match_details: DataFrame,
    match_stages: DataFrame,
    player_feed: DataFrame,
) -> DataFrame:
    """Per day and league week, the maps, players and points that a full run at the end of that day gives.

    A run sees what landed on that UTC date or earlier.  A poll of a completed map
    adds its map, players and points on the first day on which both it and the
    match's completion are current, and takes them back when either is replaced.  Points are
    added as decimals, so what is taken back leaves no trace.  A player counts while they
    have any map in the week.
    """
    spans = _completion_spans(match_details, match_stages, match_feed)
    start = F.greatest("day", "from")
    end = F.least("until", "to")
    valid = (
        _player_points(map_docs, player_feed)
        .join(spans, "matchID")
        .where(F.col("game").between(1, F.col("games")) & (end.isNull() | (start < end)))
        .select("tag", "players", F.explode(F.array(F.struct(start.alias("day"), F.lit(1).alias("sign")), F.struct(end.alias("day"), F.lit(-1).alias("sign")))).alias("at"))
        .select("tag", "players", "at.day", "at.sign")
        .where(F.col("day").isNotNull())
    )
    nothing = F.lit(0).cast("decimal(28,10)")
    # One row for the map itself, without a player, and one for each player.
    whole = F.array(F.struct(F.lit(None).cast("long").alias("playerID"), nothing.alias("points")))
    changes = (
        valid.select("tag", "day", "sign", F.explode(F.concat(whole, "players")).alias("p"))
        .groupBy("tag", "p.playerID", "day")
        .agg(F.sum("sign").alias("maps"), F.sum(F.when(F.col("sign") > 0, F.col("p.points")).otherwise(-F.col("p.points"))).alias("points"))
    )
    own = Window.partitionBy("tag", "playerID").orderBy("day")
    present = (F.sum("maps").over(own) > 0).cast("int")
    is_player = F.col("playerID").isNotNull()
    daily = (
        changes.withColumn("present", present)
        .withColumn("arrived", F.col("present") - F.lag("present", 1, 0).over(own))
        .groupBy("tag", "day")
        .agg(
            F.sum(F.when(~is_player, F.col("maps")).otherwise(0)).alias("maps"),
            F.sum(F.when(is_player, F.col("arrived")).otherwise(0)).alias("players"),
            F.sum("points").alias("points"),
        )
    )
    week = Window.partitionBy("tag").orderBy("day")
    totals = daily.select(
        "tag", "day", F.lead("day").over(week).alias("until"), *(F.sum(c).over(week).alias(c) for c in ("maps", "players", "points"))
    ).where(F.col("maps") > 0)
    days = landing_days(map_docs, match_details)
    last = F.coalesce(F.date_sub("until", 1), days.agg(F.max("day")).scalar())
    return (
        totals.withColumn("day", F.explode(F.sequence("day", last)))
        .join(days, "day", "left_semi")
        .select("day", "tag", "maps", "players", F.col("points").cast("double").alias("points"))
    )


def score_corrections(
    map_docs: DataFrame,
    match_feed: DataFrame,
    manifest: DataFrame,
    players: DataFrame,
    hours: float = 24,
) -> DataFrame:
    """Match totals that differ between the documents landed up to ``hours`` after the match's start and all of them.

    ``early_points`` and ``final_points`` are null on the side that has no row.  Both states
    of a map are picked in one aggregate; a map whose early document is still the latest
    is unnested once and counts on both sides.
    """
    polls = map_docs.join(match_starts(match_feed), "esports_match_id")
    early = landing_delay() <= F.lit(hours * MICROS_PER_HOUR)
    poll = F.struct("fetched_at", "teams")
    maps = polls.groupBy(F.col("esports_match_id").alias("matchID"), F.col("game_number").alias("game")).agg(
        F.max_by(poll, "fetched_at").alias("late"), F.max_by(poll, F.when(early, F.col("fetched_at"))).alias("soon")
    )

    def state(name: str, side: str) -> Column:
        return F.struct(F.lit(name).alias("state"), F.col(f"{side}.teams").alias("teams"))

    same = F.col("soon.fetched_at") == F.col("late.fetched_at")
    states = F.when(same, F.array(state("both", "late"))).otherwise(F.array(state("early", "soon"), state("final", "late")))
    documents = maps.join(manifest, ["matchID", "game"]).select("matchID", "game", "tag", F.explode(states).alias("s")).select("matchID", "game", "tag", "s.*")
    carry = ["tag", "state"]
    wide = docs.hero_stat_pivot(docs.hero_stat_lines(documents, carry), carry=carry)
    facts = known_team_facts(docs.score_facts(wide, players, ["state"]))

    def side(name: str) -> Column:
        there = F.col("state").isin("both", name)
        return F.when(F.count_if(there) > 0, exact_sum(F.when(there, F.col("points")))).alias(f"{name}_points")

    totals = facts.groupBy("name", "tag", "teamName", "matchID").agg(side("early"), side("final"))
    unchanged = comparable_points("early_points").eqNullSafe(comparable_points("final_points"))
    delta = F.coalesce("final_points", F.lit(0.0)) - F.coalesce("early_points", F.lit(0.0))
    return totals.where(~unchanged).withColumn("delta", delta)


def landing_sessions(map_docs: DataFrame, match_details: DataFrame, minutes: int = 60) -> DataFrame:
    """Per match, its periods of polling without a gap of more than ``minutes``.

    Polls less than ``minutes`` apart always share a session, so they are first added up by
    slots of that length.  However often a match is polled, its slots are bounded by the
    time it was polled in, and only they are put in order.
    """
    gap = max(1, int(minutes * 60_000_000))
    polls = (
        map_docs.select(F.col("esports_match_id").alias("matchID"), F.col("game_number").alias("game"), "fetched_at", F.lit(1).alias("doc"))
        .unionByName(match_details.select(F.col("id").alias("matchID"), F.lit(None).cast("int").alias("game"), "fetched_at", F.lit(0).alias("doc")))
        .distinct()
    )
    slots = polls.groupBy("matchID", F.floor(F.unix_micros("fetched_at") / gap).alias("slot")).agg(
        F.min("fetched_at").alias("started"),
        F.max("fetched_at").alias("ended"),
        F.sum("doc").alias("docs"),
        F.sum(1 - F.col("doc")).alias("details"),
        F.collect_set("game").alias("games"),
    )
    order = Window.partitionBy("matchID").orderBy("slot")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    return (
        slots.withColumn("opens", F.coalesce((pause > minutes * 60_000_000).cast("int"), F.lit(1)))
        .withColumn("session", F.sum("opens").over(order))
        .groupBy("matchID", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("docs").alias("docs"),
            F.sum("details").alias("details"),
            F.size(F.array_distinct(F.flatten(F.collect_list("games")))).cast("long").alias("maps"),
        )
        .drop("session")
    )


# Reference SQL (DuckDB).

DAILY_RUN_HISTORY_SQL = f"""
WITH {SCHEDULE_CTE},
days AS (
  SELECT DISTINCT CAST(fetched_at AS DATE) AS day FROM map_docs
  UNION SELECT CAST(fetched_at AS DATE) FROM match_details
),
polled AS (
  SELECT day, id, games FROM (
    SELECT y.day, d.id, d.games, row_number() OVER (PARTITION BY y.day, d.id ORDER BY d.fetched_at DESC) AS rn
    FROM days y JOIN match_details d ON CAST(d.fetched_at AS DATE) <= y.day)
  WHERE rn = 1
),
visible AS (
  SELECT p.day, p.id, s.tag, coalesce(list_max([g.number FOR g IN p.games]), 0) AS games
  FROM polled p JOIN schedule s ON s.id = p.id
  WHERE len(p.games) > 0 AND NOT coalesce(list_contains([g.state FOR g IN p.games], 'PENDING'), false)
),
latest AS (
  SELECT y.day, d.esports_match_id AS id, d.game_number AS game, max(d.fetched_at) AS fetched_at
  FROM days y JOIN map_docs d ON CAST(d.fetched_at AS DATE) <= y.day GROUP BY ALL
),
versions AS (
  SELECT esports_match_id AS id, game_number AS game, fetched_at, any_value(teams) AS teams
  FROM map_docs GROUP BY ALL
),
t_level AS (SELECT id, game, fetched_at, unnest(teams) AS t FROM versions),
p_level AS (SELECT id, game, fetched_at, unnest(t.players) AS p FROM t_level),
h_level AS (SELECT id, game, fetched_at, p.esports_player_id AS playerID, unnest(p.heroes) AS h FROM p_level),
s_level AS (SELECT id, game, fetched_at, playerID, h.name AS hero, unnest(h.stats) AS s FROM h_level),
heroes AS (
  SELECT id, game, fetched_at, playerID, hero,
    coalesce(avg(s.value) FILTER (WHERE s.name = 'eliminations'), 0) * 0.5
    + coalesce(avg(s.value) FILTER (WHERE s.name = 'damage'), 0) / 1000.0
    + coalesce(avg(s.value) FILTER (WHERE s.name = 'healing'), 0) / 1000.0 AS points
  FROM s_level WHERE s.value IS NOT NULL AND s.name IS NOT NULL AND hero IS NOT NULL
    AND playerID IN (SELECT id FROM (SELECT id, unnest(teams) AS m FROM player_feed) WHERE m.team.id IS NOT NULL)
  GROUP BY id, game, fetched_at, playerID, hero
)
SELECT l.day, v.tag, count(DISTINCT (h.id, h.game)) AS maps, count(DISTINCT h.playerID) AS players,
  sum(h.points) AS points
FROM latest l JOIN visible v ON v.day = l.day AND v.id = l.id AND l.game BETWEEN 1 AND v.games
JOIN heroes h ON h.id = l.id AND h.game = l.game AND h.fetched_at = l.fetched_at
GROUP BY l.day, v.tag"""

SCORE_CORRECTIONS_SQL = f"""
WITH starts AS (SELECT DISTINCT id, startDate FROM match_feed WHERE startDate IS NOT NULL),
early AS (
  WITH map_docs AS (
    SELECT d.* FROM main.map_docs d JOIN starts s ON s.id = d.esports_match_id
    WHERE epoch_us(d.fetched_at) - s.startDate * 1000 <= 24 * 3600000000
  ), {SCORING_CTE}
  SELECT name, tag, teamName, matchID, points FROM match_totals
),
final AS (
  WITH {SCORING_CTE}
  SELECT name, tag, teamName, matchID, points FROM match_totals WHERE matchID IN (SELECT id FROM starts)
)
SELECT name, tag, teamName, matchID, e.points AS early_points, f.points AS final_points,
  coalesce(f.points, 0) - coalesce(e.points, 0) AS delta
FROM early e FULL OUTER JOIN final f USING (name, tag, teamName, matchID)
WHERE round(e.points, 6) IS DISTINCT FROM round(f.points, 6)"""

LANDING_SESSIONS_SQL = """
WITH polls AS (
  SELECT DISTINCT esports_match_id AS matchID, game_number AS game, fetched_at, 1 AS doc FROM map_docs
  UNION ALL SELECT DISTINCT id, NULL, fetched_at, 0 FROM match_details
),
marked AS (
  SELECT *, CASE WHEN fetched_at <= lag(fetched_at) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
  FROM polls WINDOW w AS (PARTITION BY matchID ORDER BY fetched_at)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY matchID ORDER BY fetched_at) AS session FROM marked
)
SELECT matchID, min(fetched_at) AS started, max(fetched_at) AS ended, count(*) FILTER (WHERE doc = 1) AS docs,
  count(*) FILTER (WHERE doc = 0) AS details, count(DISTINCT game) AS maps
FROM numbered GROUP BY matchID, session"""
