"""Player profiles from season stat rates and weekly form.

Role inference and play-style clusters use Spark ML pipelines, which fit with
distributed passes over the season records (standardisation, logistic
regression, k-means) and score with a per-row transform; the forecast is a
mean over each player's latest weekly best points.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.operators.league import league_weeks
from fantasy_spark.sources.schemas import SEASON_RATES


def rated_players(season_feed: DataFrame) -> DataFrame:
    """Season records with time played and all six rates known."""
    return season_feed.where(F.col("time_played_total") > 0).dropna(subset=SEASON_RATES)


def _standardised() -> list:
    return [
        VectorAssembler(inputCols=SEASON_RATES, outputCol="rates"),
        StandardScaler(inputCol="rates", outputCol="features", withMean=True, withStd=True),
    ]


def fit_role_model(labelled: DataFrame) -> tuple[list[str], PipelineModel]:
    """A multinomial logistic regression of role on the standardised rates,
    with the role labels in index order."""
    indexer = StringIndexer(inputCol="role", outputCol="label").fit(labelled)
    model = Pipeline(stages=[*_standardised(), LogisticRegression(maxIter=100, regParam=0.01)]).fit(
        indexer.transform(labelled)
    )
    return list(indexer.labels), model


def predict_roles(labels: list[str], model: PipelineModel, players: DataFrame) -> DataFrame:
    """``playerId, name, team, predicted_role, confidence`` for the given players."""
    named = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=labels)
    return named.transform(model.transform(players)).select(
        "playerId", "name", "team", "predicted_role",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def role_inference(season_feed: DataFrame) -> DataFrame:
    """Learns role from the rates of players with a role and predicts it for
    rated players whose role is missing."""
    rated = rated_players(season_feed)
    labels, model = fit_role_model(rated.where(F.col("role").isNotNull()))
    return predict_roles(labels, model, rated.where(F.col("role").isNull()))


def player_style_clusters(season_feed: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups rated players into ``k`` play-style clusters of their
    standardised rates: ``playerId, name, role, cluster, distance``."""
    rated = rated_players(season_feed)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[*_standardised(), kmeans]).fit(rated)
    centres = model.stages[-1].clusterCenters()
    spark = season_feed.sparkSession
    # k centres of six numbers each: a table bounded by the parameters.
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)],
        "cluster int, centre array<double>",
    )
    scored = model.transform(rated).withColumn("f", vector_to_array("features"))
    squares = F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    return scored.join(F.broadcast(centre_rows), "cluster").select(
        "playerId", "name", "role", "cluster", distance.alias("distance")
    )


def points_forecast(weekly_max: DataFrame, match_stages: DataFrame, weeks: int = 3) -> DataFrame:
    """Each player's best-match points forecast for the league's next week: the
    mean over the player's last ``weeks`` weeks with a match.

    The next week is the first of the calendar after the latest week with
    points of any player; it is null once the calendar has none left.
    ``name, tag, last_tag, forecast, weeks_used``.
    """
    calendar = league_weeks(match_stages)
    place = F.struct("stage", "week", "tag")
    played = weekly_max.join(calendar, "tag").select("name", "points", place.alias("at"))
    latest = played.agg(F.max("at").alias("latest"))
    upcoming = calendar.select(place.alias("at")).where(F.col("at") > latest.scalar()).agg(F.min("at").getField("tag").alias("tag"))
    recency = Window.partitionBy("name").orderBy(F.desc("at"))
    return (
        played.withColumn("back", F.row_number().over(recency))
        .where(F.col("back") <= weeks)
        .groupBy("name")
        .agg(
            F.max("at").getField("tag").alias("last_tag"),
            F.avg("points").alias("forecast"),
            F.count(F.lit(1)).alias("weeks_used"),
        )
        .select("name", upcoming.scalar().alias("tag"), "last_tag", "forecast", "weeks_used")
    )
