"""Loading the league sources from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fantasy_spark.sources.schemas import MAP_DOC_PLAYERS, SOURCES


def read_source(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reads one source table, ``<folder>/<name>.parquet``, with its declared or a narrower schema.

    The path may be a single Parquet file or a folder of part files.
    """
    return spark.read.schema(schema or SOURCES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class LeagueTables:
    """The raw inputs of one league, read lazily from a folder.

    Every table is a lazy DataFrame; nothing is scanned until a query runs, and
    each query reads only the columns and tables it needs.
    """

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def map_docs(self) -> DataFrame:
        return self.table("map_docs")

    @property
    def map_doc_players(self) -> DataFrame:
        """The map documents with their player ids alone."""
        return read_source(self.spark, self.folder, "map_docs", MAP_DOC_PLAYERS)

    @property
    def match_details(self) -> DataFrame:
        return self.table("match_details")

    @property
    def match_feed(self) -> DataFrame:
        return self.table("match_feed")

    @property
    def team_feed(self) -> DataFrame:
        return self.table("team_feed")

    @property
    def player_feed(self) -> DataFrame:
        return self.table("player_feed")

    @property
    def season_feed(self) -> DataFrame:
        return self.table("season_feed")

    @property
    def draft_picks(self) -> DataFrame:
        return self.table("draft_picks")

    @property
    def rosters(self) -> DataFrame:
        return self.table("rosters")

    @property
    def match_stages(self) -> DataFrame:
        return self.table("match_stages")
