"""Ranking helpers.

``rank_within`` ranks inside groups with a window; Spark pushes a partial
group limit below the shuffle for ``rank() <= k``, so even a group holding a
third of all rows ships at most ``k`` (plus ties) rows per map task.

``rank_overall`` ranks a whole table without a single-partition window: rows are
first reduced to distinct values with their counts, the values are split into
ranges at approximate quantiles, each range ranks its values with a windowed
running count, and each range adds the row count of the ranges above it.  Only
the per-range totals, one row per range, are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.functions.columns import comparable_points
from fantasy_spark.plans.storage import shared_dir


def rank_within(df: DataFrame, partition: list[str], order_col: str, k: int) -> DataFrame:
    """Rows ranked at most ``k`` inside ``partition`` by ``order_col``, highest
    first, on values rounded to six places; ties at the cut are kept.  Adds
    ``rank`` (standard competition ranking)."""
    w = Window.partitionBy(*partition).orderBy(comparable_points(order_col).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def rank_overall(df: DataFrame, order_col: str, ranges: int = 16) -> DataFrame:
    """Adds ``rank``: 1 + the number of rows whose ``order_col``, rounded to
    six places, is strictly higher (standard competition ranking)."""
    value = comparable_points(order_col)
    shared_dir(df.sparkSession)
    # The rows are stored once, so that the values ranked are those of the rows
    # the ranks are joined to.
    df = df.checkpoint()
    counts = df.groupBy(value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    cuts = sorted(set(counts.approxQuantile("_v", [i / ranges for i in range(1, ranges)], 0.01)))
    # A value's range is the number of cut points at or below it, so higher
    # values fall in higher ranges.
    bucket = sum((F.when(F.col("_v") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    counts = counts.withColumn("_r", bucket)
    totals = counts.groupBy("_r").agg(F.sum("_n").alias("_rn"))
    above = totals.withColumn(
        "_above",
        F.coalesce(
            F.sum("_rn").over(
                Window.orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_r", "_above")
    inside = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_r")
                .orderBy(F.col("_v").desc())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    ranks = inside.join(above, "_r").select(
        "_v", (F.lit(1) + F.col("_above") + F.col("_before")).cast("int").alias("rank")
    )
    rows = df.withColumn("_v", value).alias("_rows")
    return rows.join(ranks.alias("_ranks"), F.col("_rows._v").eqNullSafe(F.col("_ranks._v"))).select(
        *[F.col(f"_rows.`{c}`") for c in df.columns], "rank"
    )
