"""Incremental maintenance of the stored tables as new polls land.

``HeroFactStore`` keeps the stats of the latest poll of every landed map,
whether its match is concluded or not.  Completion, league week, players and
teams are joined when facts are read, so a match that concludes, moves to
another week or is set back needs no new poll to be right.  A map is replaced
only by a strictly newer poll, so replays and late older polls change nothing
and batches can arrive in any order.

``MatchStatusStore`` keeps one status row per match from the latest detail
poll in the same way.  Both rewrite only the match buckets that a batch changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fantasy_spark.operators import documents as docs
from fantasy_spark.operators import schedule as sched
from fantasy_spark.plans.refresh import FACT_SCHEMA
from fantasy_spark.plans.storage import shared_dir
from fantasy_spark.plans.store import StoredTable

#: Matches that one bucket of a new store holds on average.
MATCHES_PER_BUCKET = 2000
LEAST_BUCKETS = 8

STORED_MAPS = T.StructType(
    [
        T.StructField("matchID", T.LongType()),
        T.StructField("game", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

STORED_STATS = T.StructType(
    [
        T.StructField("playerID", T.LongType()),
        T.StructField("matchID", T.LongType()),
        T.StructField("game", T.IntegerType()),
        T.StructField("hero", T.StringType()),
        *(T.StructField(stat, T.DoubleType()) for stat in docs.SCORED_STATS),
        T.StructField("bucket", T.IntegerType()),
    ]
)

MATCH_STATUS = T.StructType(
    [
        T.StructField("matchID", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("games", T.IntegerType()),
        T.StructField("maps", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

LAYOUT = T.StructType([T.StructField("buckets", T.IntegerType())])


def week_tags(df: DataFrame) -> list[str]:
    """The distinct league weeks of a frame; bounded by the calendar."""
    return sorted(r.tag for r in df.select("tag").distinct().collect())


def content_key(*columns: str) -> Column:
    """A key of a group's rows that does not depend on their order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")


class MatchBuckets:
    """Spreads matches over buckets by a hash of their id.

    The number of buckets follows the size of the first batch and is stored
    beside the tables, so later runs keep it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None) -> None:
        self.layout = StoredTable(spark, f"{root}/layout", LAYOUT)
        self.wanted = buckets

    def count(self, batch: DataFrame) -> int:
        stored = self.layout.read().first()
        if stored:
            return stored.buckets
        needed = self.wanted
        if needed is None:
            matches = batch.agg(F.approx_count_distinct("matchID")).first()[0]
            needed = max(LEAST_BUCKETS, -(-matches // MATCHES_PER_BUCKET))
        self.layout.replace(self.layout.spark.createDataFrame([(needed,)], LAYOUT))
        return needed

    def of(self, batch: DataFrame) -> DataFrame:
        """``batch`` with the bucket of its ``matchID``."""
        return batch.withColumn("bucket", F.pmod(F.xxhash64("matchID"), F.lit(self.count(batch))).cast("int"))


def changed_buckets(batch: DataFrame) -> list[int]:
    """The buckets of a batch's rows; bounded by the number of buckets."""
    return sorted(r.bucket for r in batch.select("bucket").distinct().collect())


def is_newer(again: bool = False) -> Column:
    """Whether a poll replaces the ``_stored`` one; with ``again``, also when it is the same poll."""
    landed, stored = F.col("fetched_at"), F.col("_stored")
    return stored.isNull() | (landed >= stored if again else landed > stored)


def latest_landings(map_docs: DataFrame) -> DataFrame:
    """``matchID, game, fetched_at`` of each map's latest poll."""
    return map_docs.groupBy(
        F.col("esports_match_id").alias("matchID"), F.col("game_number").alias("game")
    ).agg(F.max("fetched_at").alias("fetched_at"))


class HeroFactStore:
    """Stats per player, map and hero in match buckets, merged poll by poll."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None) -> None:
        shared_dir(spark)
        self.spark = spark
        self.buckets = MatchBuckets(spark, root, buckets)
        self.stats = StoredTable(spark, f"{root}/stats", STORED_STATS, "bucket", key="playerID")
        self.maps = StoredTable(spark, f"{root}/maps", STORED_MAPS, "bucket", key="matchID")

    def read(self, manifest: DataFrame, players: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Hero facts of the completed maps in ``manifest``, with their week.

        ``players`` is the player-team dimension of the facts.  Columns of ``manifest`` named
        in ``carry`` follow those of the facts.
        """
        completed = self.stats.read().drop("bucket").join(manifest, ["matchID", "game"])
        return docs.score_facts(completed, players, carry).select(*docs.FACT_COLUMNS, *carry)

    def week_versions(self, manifest: DataFrame) -> dict[str, str]:
        """For each league week, a key of its completed maps and their polls."""
        maps = self.maps.read().join(manifest, ["matchID", "game"])
        rows = maps.groupBy("tag").agg(content_key("matchID", "game", "fetched_at").alias("version"))
        return {r.tag: r.version for r in rows.collect()}

    def merge(self, map_docs: DataFrame, again: bool = False, read_once: bool = False) -> int:
        """Merges a batch of map documents; returns how many buckets changed.

        With ``again``, polls that the store has already count as new.  Merging all
        landed documents so restores buckets that a stopped overwrite left out.
        New polls are known by their keys and times, before any stats are read.  The batch is
        therefore read twice; ``read_once`` stores it first, for micro-batches that keep state.
        """
        if read_once:
            map_docs = docs.only_stats(map_docs, docs.SCORED_STATS).checkpoint()
        stored = self.maps.read().select("matchID", "game", F.col("fetched_at").alias("_stored"))
        landed = latest_landings(map_docs).join(stored, ["matchID", "game"], "left").where(is_newer(again)).drop("_stored").checkpoint()
        if landed.isEmpty():
            return 0
        newer = self.buckets.of(landed)
        parts = changed_buckets(newer)
        changed = newer.select("matchID", "game")

        def others(table: StoredTable) -> DataFrame:
            return table.read().where(F.col("bucket").isin(parts)).join(changed, ["matchID", "game"], "left_anti")

        # The documents keep their partitions from the choice of polls to the stats, so they are sent once.
        lines = docs.hero_stat_lines(docs.completed_docs(map_docs, newer.drop("fetched_at"), docs.SCORED_STATS), ["bucket"])
        fresh = docs.hero_stat_pivot(lines, carry=["bucket"])
        self.stats.replace(others(self.stats).unionByName(fresh), parts)
        # Last, so that a merge that stopped before this is done again by a replay.
        self.maps.replace(others(self.maps).unionByName(newer.select(*STORED_MAPS.fieldNames())), parts)
        return len(parts)


def status_of_polls(match_details: DataFrame) -> DataFrame:
    """The latest poll of each match in a batch, as a status row."""
    g = F.col("games")
    return sched.latest_details(match_details).select(
        "matchID",
        "fetched_at",
        sched.completed_maps().alias("games"),
        F.when(g.isNull(), F.lit(0)).otherwise(F.size(g)).cast("int").alias("maps"),
    )


class MatchStatusStore:
    """One row per match from its latest detail poll: completed maps and the
    number of maps listed."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None) -> None:
        shared_dir(spark)
        self.buckets = MatchBuckets(spark, root, buckets)
        self.table = StoredTable(spark, f"{root}/status", MATCH_STATUS, "bucket", key="matchID")

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def merge(self, match_details: DataFrame) -> bool:
        """Merges a batch of detail polls; returns whether anything changed."""
        stored = self.table.read()
        newer = self.buckets.of(
            status_of_polls(match_details)
            .join(stored.select("matchID", F.col("fetched_at").alias("_stored")), "matchID", "left")
            .where(is_newer())
            .drop("_stored")
            .checkpoint()
        )
        parts = changed_buckets(newer)
        if parts:
            kept = stored.where(F.col("bucket").isin(parts)).join(newer.select("matchID"), "matchID", "left_anti")
            self.table.replace(kept.unionByName(newer), parts)
        return bool(parts)


def touched_weeks(map_docs: DataFrame, manifest: DataFrame, since: Column) -> DataFrame:
    """League weeks with a completed map whose latest poll landed after
    ``since``, with the number of such maps."""
    return (
        latest_landings(map_docs).join(manifest, ["matchID", "game"])
        .where(F.col("fetched_at") > since)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("maps"))
    )


def recent_landings(map_docs: DataFrame, days: int = 3) -> Column:
    """The moment ``days`` before the latest landing: a default ``since``."""
    return map_docs.agg(F.max("fetched_at")).scalar() - F.expr(f"INTERVAL {int(days)} DAYS")


def weekly_partition_refresh(
    spark: SparkSession,
    map_docs: DataFrame,
    manifest: DataFrame,
    players: DataFrame,
    since: Column,
    root: str,
) -> DataFrame:
    """Builds a week-partitioned fact store from the documents landed up to
    ``since``, then rewrites only the weeks touched by later documents from
    the whole input; returns the store's rows."""
    store = StoredTable(spark, f"{root}/facts", FACT_SCHEMA, "tag", key="playerID")
    early_docs = map_docs.where(F.col("fetched_at") <= since)
    early = docs.score_facts(
        docs.hero_stat_pivot(docs.hero_stat_lines(docs.completed_docs(early_docs, manifest, docs.SCORED_STATS))),
        players,
    ).checkpoint()
    store.replace(early, week_tags(early))
    touched = week_tags(touched_weeks(map_docs, manifest, since))
    if touched:
        full = docs.score_facts(
            docs.hero_stat_pivot(
                docs.hero_stat_lines(
                    docs.completed_docs(map_docs, manifest.where(F.col("tag").isin(touched)), docs.SCORED_STATS)
                )
            ),
            players,
        )
        store.replace(full, touched)
    return store.read().select(*docs.FACT_COLUMNS)


# Reference SQL (DuckDB).

TOUCHED_WEEKS_SQL = (
    "WITH "
    + sched.SCHEDULE_CTE
    + """,
latest AS (
  SELECT esports_match_id AS matchID, game_number AS game, max(fetched_at) AS fetched_at
  FROM map_docs GROUP BY 1, 2
)
SELECT m.tag, count(*) AS maps FROM latest l JOIN manifest m ON m.matchID = l.matchID AND m.game = l.game
WHERE l.fetched_at > (SELECT max(fetched_at) FROM map_docs) - INTERVAL 3 DAY
GROUP BY m.tag"""
)

REFRESH_MATCH_STATUS_SQL = (
    "WITH "
    + sched.LATEST_DETAILS_CTE
    + """
SELECT d.matchID, d.fetched_at, c.games,
  CAST(CASE WHEN d.games IS NULL THEN 0 ELSE len(d.games) END AS INTEGER) AS maps
FROM latest_details d JOIN completed c ON c.matchID = d.matchID"""
)
