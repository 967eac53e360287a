"""One job per operator, each a function of ``(spark, folder)``.

A folder holds the tables ``documents(doc_id, text, lang, source, n_chars)``,
``labels(doc_id, quality, toxic)``, ``benchmark(item_id, text)``, ``pages(page_id, url, html)``
and ``embeddings(vec_id, embedding)`` as Parquet files or folders.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fantasy_spark.llm import centroids, contamination, fill_in_middle, language, line_quality, main_text, near_duplicates, pieces, repeated_lines, token_files, toxicity, url_filter
from fantasy_spark.llm.samples import bounded_sample, held_out
from fantasy_spark.plans.storage import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 0."""
    docs = table(spark, folder, "documents")
    trees = language.fit(docs.filter(~held_out() & docs["doc_id"].isNotNull()))
    found = language.predict(docs, trees)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str) -> Path:
    """A tokenizer's vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document to ORC files and reads back where each one stands."""
    path = run_dir(spark, "tokens")
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer)
    return token_files.token_positions(token_files.read_tokens(spark, path))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, checked by decoding them."""
    model = pieces.load_pieces(str(tokenizer_file("piece_bpe_32k.model")))
    return pieces.encode_documents(table(spark, folder, "documents"), model)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    index = contamination.build_index(table(spark, folder, "documents"), run_dir(spark, "postings"))
    found = contamination.find_passages(index, table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates.find_groups(table(spark, folder, "documents"), size=2)


def known_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document outside fold 0; of repeated labels, the worse one counts."""
    once = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return once.filter(~held_out() & F.col("doc_id").isNotNull())


def labelled_sample(docs: DataFrame, labels: DataFrame, by: str, per_label: int) -> DataFrame:
    """Documents with about ``per_label`` rows of each value of the label ``by``.

    The labels are sampled before any text is read, so what every task gets is bounded
    and no text is shuffled.
    """
    sample = bounded_sample(labels.filter(F.col(by).isNotNull()), by, per_label)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain of labelled harms: low quality first, whose chance then helps to judge toxicity."""
    rows = labelled_sample(docs, known_labels(labels), "toxic", toxicity.DOCUMENTS_PER_LABEL)
    return toxicity.fit(rows.withColumn("low_quality", 1 - F.col("quality")), ("low_quality", "toxic"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> line_quality.LineField:
    """The line field of the labelled documents, set to their overall share of good ones."""
    known = known_labels(labels)
    rows = labelled_sample(docs, known, "quality", line_quality.DOCUMENTS_PER_LABEL)
    return line_quality.fit(rows, known.agg(F.avg("quality")).first()[0])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, and whether it counts as toxic."""
    docs = table(spark, folder, "documents")
    found = toxicity.score(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    chance = F.element_at("chances", -1)
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.element_at("chances", 1).alias("low_quality_score"),
        chance.alias("score"),
        (chance >= toxicity.THRESHOLD).alias("toxic"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = table(spark, folder, "documents")
    field = fit_quality(docs, table(spark, folder, "labels"))
    predicted = (F.col("score") >= line_quality.THRESHOLD).cast("int")
    return line_quality.score(docs, field).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages")
    found = main_text.extract_pages(pages, main_text.fit(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


#: Hosts with path prefixes whose pages are allowed or blocked outright.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked, by rule or by path template."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


#: Components of the stored embeddings.
EMBEDDING_SIZE = 64


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest centroid of every embedding, with the spread of each cluster and a digest of its centroid."""
    found, means = centroids.cluster_vectors(table(spark, folder, "embeddings"), EMBEDDING_SIZE)
    digests = [(k, ",".join(map(str, mean.tolist()))) for k, mean in enumerate(means)]
    named = spark.createDataFrame(digests, "cluster int, centroid string")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per centroid, whatever the number of vectors.
    clusters = F.broadcast(spread.join(named, "cluster").crossJoin(whole))
    return found.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the new and the rebuilt text."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document other documents repeat, with a digest of the text without them."""
    found = repeated_lines.drop_repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
