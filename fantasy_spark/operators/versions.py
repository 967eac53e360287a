"""Map documents stored once per change instead of once per poll.

A map is polled far more often than its stats change.  ``map_doc_history`` keeps one
row per version of a document with the time it was current, and ``docs_as_of`` reads from
them what the latest poll said at any time, in the shape of the landed documents, so every
job on documents also runs on an earlier state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.operators.history import utc_day

MAP = ["esports_match_id", "game_number"]


def content_digest(column: str) -> Column:
    """A digest of a nested column in which order, nulls and every digit count."""
    text = F.to_json(F.struct(column), {"ignoreNullFields": "false"})
    return F.sha2(text, 256)


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows(keys, valid_from, content, polls)`` with neighbours of equal content made one row."""
    order = Window.partitionBy(*keys).orderBy("valid_from", "content")
    changed = ~F.lag("content").over(order).eqNullSafe(F.col("content"))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn(
        "run", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "run", "content").agg(
        F.min("valid_from").alias("valid_from"), F.sum("polls").alias("polls")
    ).drop("run")


def map_doc_history(map_docs: DataFrame) -> DataFrame:
    """Per map, one row for each time its document changed, with the span in which it was current.

    ``valid_to`` is null for the newest version, and ``polls`` counts all landed rows of a
    version, repeats included.  Content that comes back after other content is a new version.

    Polls are compared by digest.  They are first reduced within each day, so a map that is
    polled all season is spread over many tasks, and only its changes meet in one.
    The documents themselves are spread by content before one of each is kept: sorting them
    where they are read would take memory in proportion to the file.
    """
    docs = map_docs.select(*MAP, "fetched_at", "teams", content_digest("teams").alias("content"))
    polls = docs.groupBy(*MAP, F.col("fetched_at").alias("valid_from"), "content").agg(F.count(F.lit(1)).alias("polls"))
    daily = _runs(polls.withColumn("day", utc_day("valid_from")), [*MAP, "day"])
    until = F.lead("valid_from").over(Window.partitionBy(*MAP).orderBy("valid_from", "content"))
    versions = _runs(daily.drop("day"), MAP).withColumn("valid_to", until)
    contents = docs.repartition(*MAP, "content").groupBy(*MAP, "content").agg(F.first("teams").alias("teams"))
    return versions.join(contents, [*MAP, "content"]).select(*MAP, "valid_from", "valid_to", "polls", "teams")


def docs_as_of(history: DataFrame, time: dt.datetime | Column) -> DataFrame:
    """The document of each map that was current at ``time``, with the columns of landed documents.

    ``fetched_at`` is when its content first landed.  Maps without a poll up to then are absent.
    """
    at = time if isinstance(time, Column) else F.lit(time)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.where(current).select(*MAP, F.col("valid_from").alias("fetched_at"), "teams")


MAP_DOC_HISTORY_SQL = """
WITH polls AS (
  SELECT esports_match_id, game_number, fetched_at, first(teams) AS teams, count(*) AS polls
  FROM map_docs GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND teams IS NOT DISTINCT FROM lag(teams) OVER w THEN 0 ELSE 1 END AS changed
  FROM polls WINDOW w AS (PARTITION BY esports_match_id, game_number ORDER BY fetched_at)
),
numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY esports_match_id, game_number ORDER BY fetched_at) AS version FROM marked
),
versions AS (
  SELECT esports_match_id, game_number, version, min(fetched_at) AS valid_from, sum(polls) AS polls
  FROM numbered GROUP BY ALL
)
SELECT v.esports_match_id, v.game_number, valid_from,
  lead(valid_from) OVER (PARTITION BY v.esports_match_id, v.game_number ORDER BY valid_from) AS valid_to, v.polls, p.teams
FROM versions v JOIN polls p
  ON p.esports_match_id = v.esports_match_id AND p.game_number = v.game_number AND p.fetched_at = v.valid_from"""
