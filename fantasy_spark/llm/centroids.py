"""Centroid clustering of integer vectors with an incremental distance matrix.

Every vector keeps its exact dot product with each centroid.  A squared distance is
the vector's and the centroid's own square less twice that product, so the nearest
centroid follows from the products alone.  When centroids move, each product changes
by the vector's share in the components that moved: only these columns are read, and
none once a centroid stands still.

Vectors and products are stored as a table after every round, which the next round
reads, so a lost executor costs part of one round.  Centroids are small (their number
times their components) and travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fantasy_spark.plans.storage import run_dir

CENTROIDS = 16
ROUNDS = 3
#: Components become whole numbers of 1 / SCALE.
SCALE = 64
#: Whole components are held within plus or minus this, so that distances fit 64 bits.
LIMIT = 1 << 27

_STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def whole_vectors(rows: DataFrame, components: int) -> DataFrame:
    """(vec_id, vector) of the rows whose ``embedding`` has ``components`` finite values, as whole numbers."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.least(F.greatest(F.floor(x * SCALE), F.lit(-LIMIT)), F.lit(LIMIT)).cast("int"))
    return rows.filter((F.size("embedding") == components) & finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1), kind))


def moved(products: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The products of ``vectors`` with centroids that moved by ``change``, from those before."""
    products = products.copy()
    for centroid, step in enumerate(change):
        at = np.flatnonzero(step)
        if len(at):
            products[:, centroid] += vectors[:, at] @ step[at]
    return products


def _assign(centroids: np.ndarray, change: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Brings the stored products up to date and finds each vector's nearest centroid; of equally near ones, the first."""
    squares = (centroids**2).sum(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), np.int64)
            before = _matrix(batch.column("products"), np.int64) if "products" in batch.schema.names else np.zeros((len(vectors), len(centroids)), np.int64)
            products = moved(before, vectors, change)
            beyond = squares - 2 * products
            cluster = beyond.argmin(1)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id"),
                    "vector": batch.column("vector"),
                    "products": _lists(products, pa.int64()),
                    "cluster": pa.array(cluster, pa.int32()),
                    "distance": (vectors**2).sum(1) + beyond[np.arange(len(vectors)), cluster],
                }
            )

    return assign


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cluster, component and batch: the vectors of the cluster and their sum."""
    for batch in batches:
        vectors, cluster = _matrix(batch.column("vector"), np.int64), batch.column("cluster").to_numpy()
        for number in np.unique(cluster):
            own = vectors[cluster == number]
            width = own.shape[1]
            yield pa.record_batch(
                {
                    "cluster": np.full(width, number, np.int32),
                    "component": np.arange(width, dtype=np.int32),
                    "n": np.full(width, len(own)),
                    "total": own.sum(0),
                }
            )


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean vector; the centroid of an empty cluster stays."""
    parts = state.select("vector", "cluster").mapInArrow(_sums, "cluster int, component int, n long, total long")
    total = F.sum(F.col("total").cast("decimal(28,0)")).alias("total")
    new = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), total).collect():
        new[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return new


def start_order(seed: int) -> Column:
    """A random but repeatable order of vectors, by their id; a null id counts as an empty one."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)


def cluster_vectors(rows: DataFrame, components: int, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, vector, products, cluster, distance) of every usable row of ``rows(vec_id, embedding)``, and the centroids.

    Vectors with another number of components, or with a null or infinite one, are left
    out.  Centroids start as the first vectors in ``start_order`` (all of them if there are
    fewer) and move ``rounds`` times to the floor of their vectors' mean.  Equally near
    centroids: the first one counts.  Repeated rows and ids count as often as they occur.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "centroids")
    state = whole_vectors(rows, components)
    first = state.orderBy(start_order(seed), "vector").limit(centroids).collect()
    now = np.array([r["vector"] for r in first], np.int64).reshape(-1, components)
    if not len(now):
        return spark.createDataFrame([], _STATE), now
    change = now
    for number in range(rounds + 1):
        state.mapInArrow(_assign(now, change), _STATE).write.parquet(f"{path}/{number}")
        state = spark.read.parquet(f"{path}/{number}")
        if number < rounds:
            new = _means(state, now)
            change, now = new - now, new
    return state, now
