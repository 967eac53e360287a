"""Small frames for the tests of the text operators; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, score double, node long, segment string"


def frame(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    """Documents with columns that operators also use inside; missing trailing values are null."""
    width = len(schema.split(","))
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema).repartition(3)


ODD = [
    (1, "alpha beta gamma delta epsilon zeta"),
    (1, "alpha beta gamma delta epsilon zeta"),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "word"),
    (None, "alpha beta gamma delta epsilon zeta"),
    (6, "x" * 300_000),
    (7, "long text of many words " * 20_000),
    (8, "Été à Köln — ñandú 東京 🙂 ▁ <|endoftext|>"),
]
