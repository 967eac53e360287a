"""Imports landed API responses and hand-kept lists as the league's source tables.

A landing folder holds one file or folder per source: map and match documents
as ``map_docs`` and ``match_details``, response envelopes as ``match_feed``,
``player_feed``, ``team_feed`` and ``season_feed`` (all JSON), and the lists
``match_stages.csv``, ``rosters.csv`` and ``draft_picks.csv``.  After the import
every league job runs on the folder of tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fantasy_spark.sources import files
from fantasy_spark.sources.schemas import SOURCES

DOCUMENTS = ["map_docs", "match_details"]

#: The field of each response that holds its records.
ENVELOPES = {
    "match_feed": "content",
    "player_feed": "content",
    "team_feed": "competitors",
    "season_feed": "data",
}

MALFORMED = "_malformed"

#: What cannot be read, with the source and the file it stands in.
QUARANTINE = "source string, file string, text string"


def parse_landed(spark: SparkSession, path: str, schema: T.StructType, whole_files: bool) -> DataFrame:
    """``file, text, doc`` per landed text; ``doc._malformed`` holds a text that does not fit ``schema``.

    A text is a whole file, or with ``whole_files`` off a line.  Blank ones are left out.
    """
    fields = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType())])
    return (
        spark.read.text(path, wholetext=whole_files)
        .where(F.col("value").rlike(r"\S"))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("value").alias("text"),
            F.from_json("value", fields, {"columnNameOfCorruptRecord": MALFORMED}).alias("doc"),
        )
    )


def import_lists(spark: SparkSession, landing: str, tables: str) -> DataFrame:
    """Writes the tables of the draft, the rosters and the calendar to ``tables``, from the CSV lists in ``landing``.

    Spoiled lines enter no table.  They are stored under ``tables/malformed`` and returned
    as ``source, file, text``.
    """
    spoiled = []
    for name in ("draft_picks", "rosters", "match_stages"):
        # Each file is parsed once; its sound and its spoiled lines are told apart afterwards.
        parsed = f"{tables}/parsed/{name}"
        is_draft = name == "draft_picks"
        files.read_list(spark, f"{landing}/{name}.csv", files.DRAFT_CSV if is_draft else SOURCES[name]).write.parquet(parsed)
        lines = spark.read.parquet(parsed)
        sound = files.sound_lines(lines)
        (files.draft_picks(sound) if is_draft else sound).write.parquet(f"{tables}/{name}.parquet")
        text = F.rtrim(F.col(files.SPOILED), F.lit("\r\n")).alias("text")
        kept_apart = lines.where(F.col(files.SPOILED).isNotNull()).select(F.lit(name).alias("source"), "file", text)
        kept_apart.write.parquet(f"{tables}/malformed/{name}")
        spoiled.append(spark.read.schema(QUARANTINE).parquet(f"{tables}/malformed/{name}"))
    return reduce(DataFrame.unionByName, spoiled)


def import_landed(spark: SparkSession, landing: str, tables: str, whole_files: bool = True) -> DataFrame:
    """Writes the source tables of ``landing`` to the new folder ``tables``.

    Malformed JSON texts and spoiled lines of lists enter no table.  They are stored in
    ``tables`` too and returned as ``source, file, text``.
    """
    malformed = [import_lists(spark, landing, tables)]
    for name in [*DOCUMENTS, *ENVELOPES]:
        key = ENVELOPES.get(name)
        schema = T.StructType([T.StructField(key, T.ArrayType(SOURCES[name]))]) if key else SOURCES[name]
        parsed = parse_landed(spark, f"{landing}/{name}", schema, whole_files)
        is_malformed = F.col(f"doc.{MALFORMED}").isNotNull()
        seen = Observation()
        good = parsed.observe(seen, F.count_if(is_malformed).alias("malformed")).where(~is_malformed)
        records = good.select(F.inline(f"doc.{key}")) if key else good.select("doc.*").drop(MALFORMED)
        records.write.parquet(f"{tables}/{name}.parquet")
        # Texts are parsed a second time only where some were malformed.
        if seen.get["malformed"]:
            path = f"{tables}/malformed/{name}"
            parsed.where(is_malformed).select(F.lit(name).alias("source"), "file", "text").write.parquet(path)
            malformed.append(spark.read.parquet(path))
    return reduce(DataFrame.unionByName, malformed)
