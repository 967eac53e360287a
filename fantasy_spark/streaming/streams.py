"""Structured Streaming jobs over landed polls.

Map documents and detail polls are read as file streams with their declared
schemas.  Progress lives in each query's checkpoint; every micro-batch is
merged into a stored table by an idempotent merge (a replayed batch finds
nothing newer), so a query stopped at any point restarts from its checkpoint
without loss or double counting.  The schedule, players and rosters are
re-read for every micro-batch, so they act as slowly changing side inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fantasy_spark.operators import documents as docs
from fantasy_spark.operators import league
from fantasy_spark.operators import quality
from fantasy_spark.operators import schedule as sched
from fantasy_spark.operators import scoring as score
from fantasy_spark.plans.incremental import HeroFactStore, MatchStatusStore, content_key
from fantasy_spark.plans.store import StoredTable
from fantasy_spark.sources.schemas import MAP_DOCS, MATCH_DETAILS
from fantasy_spark.sources.tables import LeagueTables

#: Landed data that one micro-batch takes; many small files make one batch.
BATCH_BYTES = 64 << 30

WEEKLY_BEST = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("teamName", T.StringType()),
        T.StructField("matchID", T.LongType()),
        T.StructField("eliminations", T.DoubleType()),
        T.StructField("damage", T.DoubleType()),
        T.StructField("healing", T.DoubleType()),
        T.StructField("points", T.DoubleType()),
    ]
)

OWNER_POINTS = T.StructType(
    [
        T.StructField("fantasyTeam", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("players", T.LongType()),
    ]
)

WEEK_VERSIONS = T.StructType([T.StructField("tag", T.StringType()), T.StructField("version", T.StringType())])

LANDINGS = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("esports_match_id", T.LongType()),
        T.StructField("game_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n", T.LongType()),
    ]
)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source needs a folder or a glob; this lets one landed file,
    or a folder of them, be streamed alike.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """A file stream of Parquet polls landing at ``path`` (a file, a folder or
    a glob), taking about ``bytes_per_trigger`` of new files per micro-batch."""
    source = path if any(ch in path for ch in "*?[{") else exact_glob(path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(source)
    )


def run_batches(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Runs a stream over everything available now, micro-batch by micro-batch,
    handing each batch to ``handle``, and waits for it to finish."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class LiveLeague:
    """Hero facts, weekly bests and owner points kept current from a stream
    of map documents.

    Weekly bests and owner points are derived from the facts.  For each week the
    store notes which polls, players and rosters they were made from, after both
    are written.  A week whose note differs from the present inputs is made
    again, so neither a stop between two writes nor a change of the schedule
    leaves it stale.
    """

    def __init__(self, spark: SparkSession, sources: str, root: str) -> None:
        self.spark = spark
        self.sources = sources
        self.facts = HeroFactStore(spark, f"{root}/facts")
        self.best = StoredTable(spark, f"{root}/weekly_best", WEEKLY_BEST, "tag", key="name")
        self.owners = StoredTable(spark, f"{root}/owner_points", OWNER_POINTS, "tag", key="fantasyTeam")
        self.weeks = StoredTable(spark, f"{root}/weeks", WEEK_VERSIONS)
        self.checkpoint = f"{root}/checkpoint"

    def _side_inputs(self) -> tuple[LeagueTables, DataFrame, DataFrame]:
        t = LeagueTables(self.spark, self.sources)
        manifest = sched.map_manifest(
            sched.played_matches(
                sched.match_schedule(t.match_feed, t.match_details, t.match_stages)
            )
        )
        return t, manifest, docs.fact_players(t.player_feed, t.team_feed)

    def read_facts(self) -> DataFrame:
        """The facts of the maps that are completed now."""
        _, manifest, players = self._side_inputs()
        return self.facts.read(manifest, players)

    def refresh(self) -> list[str]:
        """Makes weekly bests and owner points of changed weeks again; returns these weeks."""
        t, manifest, players = self._side_inputs()
        around = "/".join(str(df.agg(content_key(*df.columns)).first()[0]) for df in (players, t.rosters))
        present = {tag: f"{version}/{around}" for tag, version in self.facts.week_versions(manifest).items()}
        noted = {r.tag: r.version for r in self.weeks.read().collect()}
        tags = sorted(tag for tag in present.keys() | noted.keys() if present.get(tag) != noted.get(tag))
        if tags:
            facts = self.facts.read(manifest.where(F.col("tag").isin(tags)), players)
            best = score.weekly_best_match(score.match_totals(facts)).checkpoint()
            self.best.replace(best, tags)
            self.owners.replace(league.owner_weekly_points(best, t.rosters), tags)
            self.weeks.replace(self.spark.createDataFrame(sorted(present.items()), WEEK_VERSIONS))
        return tags

    def run(self, map_docs_path: str, with_reports: bool = True, stream: DataFrame | None = None) -> None:
        """Merges what has landed at ``map_docs_path``, or a ``stream`` of it that may keep state."""
        docs_stream = stream if stream is not None else read_stream(self.spark, map_docs_path, MAP_DOCS)

        def merge(batch: DataFrame, _: int) -> None:
            self.facts.merge(batch, read_once=stream is not None)
            if with_reports:
                self.refresh()

        run_batches(docs_stream, self.checkpoint, merge)
        if with_reports:
            self.refresh()


def stream_hero_facts(spark: SparkSession, sources: str, map_docs_path: str, root: str) -> DataFrame:
    """Hero facts maintained from a stream of map documents."""
    live = LiveLeague(spark, sources, root)
    live.run(map_docs_path, with_reports=False)
    return live.read_facts()


def stream_weekly_best(spark: SparkSession, sources: str, map_docs_path: str, root: str) -> DataFrame:
    """Weekly best matches maintained from a stream of map documents; a newer
    poll that lowers a match total removes it as best."""
    live = LiveLeague(spark, sources, root)
    live.run(map_docs_path)
    return live.best.read()


def stream_owner_live_points(
    spark: SparkSession, sources: str, map_docs_path: str, root: str
) -> DataFrame:
    """Owner points per week maintained from a stream of map documents."""
    live = LiveLeague(spark, sources, root)
    live.run(map_docs_path)
    return live.owners.read()


def stream_watermarked_facts(
    spark: SparkSession, sources: str, map_docs_path: str, root: str, delay: str = "6 hours"
) -> DataFrame:
    """Hero facts from a stream that drops polls whose landing time is more
    than ``delay`` behind the latest landing time of earlier micro-batches
    (the event-time watermark); repeats of a poll within the watermark are
    dropped too, and their state is evicted once the watermark passes."""
    stream = (
        read_stream(spark, map_docs_path, MAP_DOCS)
        .withWatermark("fetched_at", delay)
        .dropDuplicatesWithinWatermark(["esports_match_id", "game_number", "fetched_at"])
    )
    live = LiveLeague(spark, sources, root)
    live.run(map_docs_path, with_reports=False, stream=stream)
    return live.read_facts()


def stream_match_status(spark: SparkSession, match_details_path: str, root: str) -> DataFrame:
    """Completed maps per match maintained from a stream of detail polls."""
    store = MatchStatusStore(spark, f"{root}/status")
    run_batches(
        read_stream(spark, match_details_path, MATCH_DETAILS),
        f"{root}/checkpoint",
        lambda batch, _: store.merge(batch),
    )
    return store.read().select("matchID", "games")


def stream_landing_monitor(spark: SparkSession, map_docs_path: str, root: str) -> DataFrame:
    """Per landing hour: documents, distinct maps and repeated polls.

    Each micro-batch writes its per-poll counts to a folder named after its
    batch id, replacing that folder if the batch is replayed after a restart;
    the hourly figures are then aggregated over all batches.
    """
    landings = f"{root}/landings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The hour is cut on epoch seconds, so it is the UTC hour whatever
        # the session's time zone.
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
        batch.groupBy(
            hour.alias("hour"),
            "esports_match_id", "game_number", "fetched_at",
        ).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{landings}/batch={batch_id}"
        )

    polls = read_stream(spark, map_docs_path, MAP_DOCS).select("esports_match_id", "game_number", "fetched_at")
    run_batches(polls, f"{root}/checkpoint", handle)
    return hourly_landings(spark.read.schema(LANDINGS).parquet(landings))


def hourly_landings(polls: DataFrame) -> DataFrame:
    """Hourly documents, distinct maps and repeats from per-poll counts."""
    per_poll = polls.groupBy("hour", "esports_match_id", "game_number", "fetched_at").agg(
        F.sum("n").alias("n")
    )
    per_map = per_poll.groupBy("hour", "esports_match_id", "game_number").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("polls")
    )
    return per_map.groupBy("hour").agg(
        F.sum("n").alias("docs"),
        F.count(F.lit(1)).alias("maps"),
        (F.sum("n") - F.sum("polls")).alias("repeats"),
    )


def stream_late_map_docs(
    spark: SparkSession, sources: str, map_docs_path: str, root: str, hours: float = 24
) -> DataFrame:
    """Late documents flagged as they arrive: a stream-static join with the
    schedule feed appended to a Parquet sink, which commits exactly once."""
    feed = LeagueTables(spark, sources).match_feed
    late = quality.late_map_docs(read_stream(spark, map_docs_path, MAP_DOCS), feed, hours)
    out = f"{root}/late"
    query = (
        late.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(late.schema).parquet(out)


def stream_completed_facts(spark: SparkSession, sources: str, map_docs_path: str, match_details_path: str, root: str) -> DataFrame:
    """Hero facts from two streams, map documents and detail polls, whichever of them lands first.

    Each stream keeps the latest state of its own side, so a document waits for its
    match's completion as long as need be, and a later poll can withdraw it.  The sides meet when facts are
    read.  ``as_of`` is the later landing time of a fact's document and its match's poll; it is found per map,
    before the far more numerous facts are joined.
    """
    live = LiveLeague(spark, sources, f"{root}/documents")
    live.run(map_docs_path, with_reports=False)
    status = MatchStatusStore(spark, f"{root}/status")
    run_batches(
        read_stream(spark, match_details_path, MATCH_DETAILS), f"{root}/status_checkpoint", lambda batch, _: status.merge(batch)
    )
    t = LeagueTables(spark, sources)
    calendar = t.match_stages.join(t.match_feed.select("id").distinct(), "id").select(F.col("id").alias("matchID"), "tag")
    completed = status.read().where(F.col("games") > 0).join(calendar, "matchID")
    games = F.explode(F.sequence(F.lit(1), F.col("games"))).alias("game")
    manifest = completed.select("matchID", games, "tag", F.col("fetched_at").alias("_polled"))
    landed = live.facts.maps.read().select("matchID", "game", F.col("fetched_at").alias("_landed"))
    maps = manifest.join(landed, ["matchID", "game"]).select("matchID", "game", "tag", F.greatest("_landed", "_polled").alias("as_of"))
    return live.facts.read(maps, docs.fact_players(t.player_feed, t.team_feed), ["as_of"])


# Reference SQL (DuckDB) for the hourly landing figures.

STREAM_LANDING_MONITOR_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS docs,
  count(DISTINCT (esports_match_id, game_number)) AS maps,
  count(*) - count(DISTINCT (esports_match_id, game_number, fetched_at)) AS repeats
FROM map_docs GROUP BY 1"""

STREAM_COMPLETED_FACTS_SQL = f"""
WITH {docs.HERO_FACTS_CTE},
landed AS (SELECT esports_match_id AS matchID, game_number AS game, max(fetched_at) AS at FROM map_docs GROUP BY ALL),
polled AS (SELECT id AS matchID, max(fetched_at) AS at FROM match_details GROUP BY ALL)
SELECT {", ".join(f"f.{c}" for c in docs.FACT_COLUMNS)}, greatest(l.at, p.at) AS as_of
FROM facts f JOIN landed l ON l.matchID = f.matchID AND l.game = f.game JOIN polled p ON p.matchID = f.matchID"""
