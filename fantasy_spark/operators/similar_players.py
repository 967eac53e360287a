"""The players most similar to each player, by the angle between their season profiles.

Comparing all pairs would grow with the square of the players, so profiles are dealt to
the nearest of some pivot profiles.  Every player is first compared with its own cell, which
gives a similarity that the k-th best must reach.  No profile of another cell can be
nearer than the distance to its pivot less the cell's radius, so cells that cannot reach
that similarity are skipped.  The result is exact: the bound never skips a better player.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.operators.profiles import rated_players
from fantasy_spark.plans.storage import shared_dir
from fantasy_spark.sources.schemas import SEASON_RATES

#: Pivots are sent to every task; this bounds them at some 200 kB.
MOST_PIVOTS = 4096
#: Profiles that one comparison holds on each side.
BLOCK = 4096
#: Decimals at which similarities are ranked, and the margin for rounding in a bound.
DECIMALS = 9
MARGIN = 1e-8

_PROFILE = "playerId long, profile array<double>"


def profiles(season_feed: DataFrame) -> DataFrame:
    """``playerId, profile``: standardised rates of rated players, scaled to length one.

    A rate that is the same for all players is left out.  A player with exactly average
    rates points nowhere and has no profile.
    """
    rated = rated_players(season_feed)
    spread = rated.agg(*(F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in SEASON_RATES)).first()
    used = [c for c in SEASON_RATES if spread[c]["deviation"]]
    scaled = F.array(*((F.col(c) - spread[c]["mean"]) / spread[c]["deviation"] for c in used)).cast("array<double>")
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return (
        rated.select("playerId", scaled.alias("scaled"))
        .withColumn("length", length)
        .where(F.col("length") > 0)
        .select("playerId", F.transform("scaled", lambda x: x / F.col("length")).alias("profile"))
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


def _nearest_pivot(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column("profile")), pivots)
                cell = away.argmin(1)
                columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell])]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cell", "away"])

    return deal


def _cells_in_reach(pivots: np.ndarray, radius: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cells that may hold a profile at least as similar as ``least``."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gap = np.maximum(_distances(_matrix(batch.column("profile")), pivots) - radius, 0)
                row, cell = np.nonzero(1 - gap**2 / 2 >= batch.column("least").to_numpy()[:, None] - MARGIN)
                near = batch.select(["playerId", "profile"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*near.columns, pa.array(cell, pa.int32())], names=["playerId", "profile", "cell"])

    return reach


def _best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each query's ``k`` most similar members of one block, ties at the cut included."""

    def best(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.table({"playerId": pa.array([], pa.int64()), "other_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        ids, others = queries["playerId"].to_numpy(), members["playerId"].to_numpy()
        similar = np.clip(_matrix(queries["profile"]) @ _matrix(members["profile"]).T, -1, 1)
        ranked = np.where(ids[:, None] == others, -np.inf, similar.round(DECIMALS))
        cut = np.partition(ranked, -k, 1)[:, -k] if len(others) > k else np.full(len(ids), -2.0)
        row, column = np.nonzero((ranked >= cut[:, None]) & (ranked > -np.inf))
        return pa.table({"playerId": ids[row], "other_id": others[column], "similarity": similar[row, column]})

    return best


def _search(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k`` best members for each query among the cells it names, ranked; large cells are compared block by block."""
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("m_blocks"))
    asked = queries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q_blocks"))
    grid = F.broadcast(sizes.join(asked, "cell"))  # one row per pivot at most

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("playerId"), own).cast("int").alias(own[0])
        return rows.join(grid, "cell").select("cell", "playerId", "profile", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0]))

    keys = ["cell", "q", "m"]
    pairs = dealt(queries, "q_blocks", "m_blocks").groupBy(*keys).cogroup(dealt(members, "m_blocks", "q_blocks").groupBy(*keys))
    found = pairs.applyInArrow(_best(k), "playerId long, other_id long, similarity double")
    order = Window.partitionBy("playerId").orderBy(F.round("similarity", DECIMALS).desc())
    return found.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)


def similar_players(season_feed: DataFrame, k: int = 5) -> DataFrame:
    """``playerId, other_id, similarity, rank``: each player's ``k`` most similar others, ties at the cut included."""
    shared_dir(season_feed.sparkSession)
    rows = profiles(season_feed).checkpoint()
    wanted = min(MOST_PIVOTS, int(rows.count() ** 0.5) + 1)
    pivots = np.array([r["profile"] for r in rows.orderBy(F.xxhash64("playerId")).limit(wanted).collect()])
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], "playerId long, other_id long, similarity double, rank int")
    members = rows.mapInArrow(_nearest_pivot(pivots), f"{_PROFILE}, cell int, away double").checkpoint()
    radius = np.full(len(pivots), -np.inf)
    for row in members.groupBy("cell").agg(F.max("away").alias("radius")).collect():
        radius[row["cell"]] = row["radius"]
    own_cell = members.select(*(F.col(c).alias(c) for c in ("playerId", "profile", "cell")))
    inside = _search(own_cell, members, k).groupBy("playerId").agg(F.max("rank").alias("found"), F.count("*").alias("n"), F.min("similarity").alias("least"))
    # With fewer than k others in its own cell, a player has no bound yet.
    least = F.when(F.col("n") >= k, F.col("least")).otherwise(-1.0)
    bounded = members.join(inside, "playerId", "left").select("playerId", "profile", F.coalesce(least, F.lit(-1.0)).alias("least"))
    queries = bounded.mapInArrow(_cells_in_reach(pivots, radius), f"{_PROFILE}, cell int").checkpoint()
    return _search(queries, members, k).select("playerId", "other_id", "similarity", "rank")


# Reference SQL (DuckDB); it compares all pairs.

SIMILAR_PLAYERS_SQL = """
WITH rated AS (
  SELECT playerId, [{rates}] AS rates FROM season_feed WHERE time_played_total > 0 AND {known}
),
long AS (SELECT playerId, unnest(rates) AS x, generate_subscripts(rates, 1) AS i FROM rated),
spread AS (SELECT i, avg(x) AS mean, stddev_pop(x) AS deviation FROM long GROUP BY i),
z AS (
  SELECT playerId, list((x - mean) / deviation ORDER BY i) AS v
  FROM long JOIN spread USING (i) WHERE deviation > 0 GROUP BY playerId
),
pairs AS (
  SELECT a.playerId, b.playerId AS other_id, list_cosine_similarity(a.v, b.v) AS similarity
  FROM z a JOIN z b ON a.playerId <> b.playerId
)
SELECT playerId, other_id, similarity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY playerId ORDER BY round(similarity, 9) DESC) AS rank FROM pairs)
WHERE rank <= 5""".format(rates=", ".join(SEASON_RATES), known=" AND ".join(f"{c} IS NOT NULL" for c in SEASON_RATES))
