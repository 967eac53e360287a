"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage before it
kept and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fantasy_spark.llm import contamination, jobs, line_quality, near_duplicates, pieces, toxicity
from fantasy_spark.plans.storage import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose lines read like junk."""
    return line_quality.drop_bad(docs, jobs.fit_quality(docs, jobs.table(spark, sf_dir, "labels")))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents."""
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return contamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"), run_dir(spark, "postings"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document that is left."""
    model = pieces.load_pieces(str(jobs.tokenizer_file("piece_bpe_32k.model")))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_passages", keep_clean_of_benchmarks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored as Parquet and read by the next stage."""
    docs = jobs.table(spark, sf_dir, "documents")
    path = run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
