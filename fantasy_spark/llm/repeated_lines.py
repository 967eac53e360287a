"""Drops lines that many documents share, such as menus, notices and licence texts.

1. The lines of each text are normalised and hashed.  Each document names a hash once,
   and these are counted before and after the shuffle, so a line that stands in a third
   of all documents reaches the counting task as one row per map task.
2. Lines with a frequent hash are marked by their position.  The frequent hashes are
   few beside all lines; Spark sends them to every task when they are small and
   otherwise deals both sides out by hash and splits hot ones.
3. Each text is put together again from its other positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that must hold a line for it to be dropped.
DOCUMENTS = 10
#: Code points that a normalised line must have to be dropped.
LEAST_CHARS = 1

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space, its ASCII letters in lower case."""
    inner = F.btrim(line, F.lit(_SPACE))
    return F.when(F.octet_length(inner) == F.length(inner), F.lower(inner)).otherwise(F.translate(inner, _UPPER, _UPPER.lower()))


def drop_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of every row of ``docs(doc_id, text)``.

    A line goes from every document if at least ``documents`` rows hold its key and the
    key has at least ``least_chars`` code points.  ``n_lines`` counts the lines before.  A null
    or empty text has one empty line.  Every row counts as a document of its own, also
    where rows repeat or share an id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= least_chars, F.xxhash64(key))

    hashes = F.transform("lines", hashed)
    once = rows.select(F.explode(F.array_distinct(hashes)).alias("line")).filter("line is not null")
    frequent = once.groupBy("line").agg(F.count("*").alias("found")).filter(F.col("found") >= documents).select("line")
    placed = rows.select("doc_id", "text_hash", F.posexplode(hashes).alias("place", "line"))
    marked = placed.join(frequent, "line").groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    dropped = marked.agg(F.collect_set("place").alias("dropped"))

    same = rows["doc_id"].eqNullSafe(dropped["id"]) & (rows["text_hash"] == dropped["hash"])
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return rows.join(dropped, same, "left").select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n").alias("text"),
    )
