"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another, and each classifier also sees the
chances that the earlier ones gave.  While a classifier is trained, those chances
come from models that did not see the document (out-of-fold predictions), nor chose
their words by it, so it learns to trust them no more than it may trust them on new documents.

The features are words whose share of documents differs clearly between the two
labels of any category; each counts once per document, so length does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.llm.linear import fit_logistic, logistic
from fantasy_spark.llm.samples import bounded_sample
from fantasy_spark.llm.text_arrays import ALPHANUMERIC, text_slices, words
from fantasy_spark.plans.storage import shared_dir

#: Labelled documents per label of the last category that the models are fitted on.
DOCUMENTS_PER_LABEL = 5000
#: Most telling words of each category that the models may use.
TERMS = 300
#: Least log-likelihood ratio of a word, so that rare words do not pass by chance.
LEAST_EVIDENCE = 8.0
#: Pull of the weights towards 0.
RIDGE = 1.0
FOLDS = 5
THRESHOLD = 0.3


@dataclass(frozen=True)
class Chain:
    """Words as sorted hashes, and per category its weights: words, earlier chances, intercept."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def presence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which terms each text holds."""
        out = np.zeros((len(offsets) - 1, len(self.terms)), np.float32)
        if len(self.terms):
            found, first = words(data, offsets, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
            hit = np.flatnonzero(self.terms[at] == found)
            out[np.searchsorted(first, hit, "right") - 1, at[hit]] = 1
        return out

    def chances(self, presence: np.ndarray) -> np.ndarray:
        """The chance of each category (columns) for each text."""
        for weights in self.weights:
            presence = np.column_stack([presence, logistic(presence @ weights[:-1] + weights[-1])])
        return presence[:, len(self.terms) :]


def fit_words(presence: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of words, ``earlier`` chances and the intercept.

    Each word counts by the logarithm of how much more often one label holds it than the
    other.  The pull to 0 thus spares words that tell the labels apart, and common words
    cannot outvote them together.
    """
    held = [(presence[y == label].sum(0) + 1) / ((y == label).sum() + 2) for label in (1, 0)]
    scale = np.concatenate([np.abs(np.log(held[0] / held[1])), np.ones(earlier.shape[1])])
    weights = fit_logistic(np.column_stack([presence, earlier]) * scale, y, RIDGE)
    weights[:-1] *= scale
    return weights


def fit_chain(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray, telling: dict[int | None, np.ndarray] | None = None
) -> tuple[np.ndarray, ...]:
    """Weights of one classifier per column of ``labels``, in order.

    ``telling`` marks the columns of ``features`` that a model may use: under each fold those
    chosen without it, and under None those of the classifiers returned.  All may be used if it is left out.
    """
    telling = telling or {}
    every = np.ones(features.shape[1], bool)
    weights = []
    earlier = np.zeros((len(labels), 0))
    for y in labels.T:
        weights.append(fit_words(features[:, telling.get(None, every)], earlier, y))
        unseen = np.full(len(y), y.mean())
        for fold in np.unique(folds):
            out = folds == fold
            if not out.all():
                seen = features[:, telling.get(fold, every)]
                own = fit_words(seen[~out], earlier[~out], y[~out])
                unseen[out] = logistic(np.column_stack([seen, earlier])[out] @ own[:-1] + own[-1])
        earlier = np.column_stack([earlier, unseen])
    return tuple(weights)


def _word_counts(batches: Iterator[pa.RecordBatch], categories: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Per word and fold: how many documents hold it, and how many of those are in each category."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            found, first = words(data, offsets, ALPHANUMERIC)
            doc = np.repeat(np.arange(rows.num_rows), np.diff(first))
            order = np.lexsort((doc, found))
            found, doc = found[order], doc[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
            term, number = np.unique(found[new], return_inverse=True)
            place = number * FOLDS + rows.column("fold").to_numpy()[doc[new]]
            columns = {"term": term.astype(np.int64)}
            for k, c in enumerate((None, *categories)):
                label = None if c is None else rows.column(c).to_numpy(zero_copy_only=False)[doc[new]]
                counts = np.bincount(place, weights=label, minlength=len(term) * FOLDS).astype(np.int64).reshape(-1, FOLDS)
                columns |= {f"n{k}_{fold}": np.ascontiguousarray(counts[:, fold]) for fold in range(FOLDS)}
            yield pa.record_batch(columns)


def _evidence(n: Column, positive: Column, total: int, total_positive: int) -> Column:
    """Log-likelihood ratio of a word's documents against the share of the label overall."""
    share = min(max(total_positive / max(total, 1), 1e-6), 1 - 1e-6)
    own = positive / n
    yes = F.when(positive > 0, positive * F.log(own / share)).otherwise(0.0)
    no = F.when(positive < n, (n - positive) * F.log((1 - own) / (1 - share))).otherwise(0.0)
    return F.when(n > 1, 2 * (yes + no))


def telling_words(sample: DataFrame, categories: tuple[str, ...]) -> dict[int | None, set[int]]:
    """The hashes of the most telling words of any category: under each fold those found without it, under None those of all rows."""
    names = [f"n{k}_{fold}" for k in range(len(categories) + 1) for fold in range(FOLDS)]
    columns = ", ".join(f"{n} long" for n in names)
    counts = sample.mapInArrow(lambda it: _word_counts(it, categories), f"term long, {columns}").groupBy("term").agg(*(F.sum(n).alias(n) for n in names))
    sizes = sample.groupBy("fold").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).collect()
    scores = []
    for left_out in (None, *range(FOLDS)):
        kept = [fold for fold in range(FOLDS) if fold != left_out]
        rows = [r for r in sizes if r["fold"] != left_out]
        held = [reduce(Column.__add__, (F.col(f"n{k}_{fold}") for fold in kept)) for k in range(len(categories) + 1)]
        for k, category in enumerate(categories):
            evidence = _evidence(held[0], held[k + 1], sum(r["n"] for r in rows), sum(r[category] for r in rows))
            scores.append(F.struct(F.lit(left_out).cast("int").alias("left_out"), F.lit(k).alias("category"), evidence.alias("evidence")))
    each = counts.select("term", F.inline(F.array(*scores))).filter(F.col("evidence") >= LEAST_EVIDENCE)
    best = Window.partitionBy("left_out", "category").orderBy(F.desc("evidence"), "term")
    chosen: dict[int | None, set[int]] = {left_out: set() for left_out in (None, *range(FOLDS))}
    for r in each.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= TERMS).collect():
        chosen[r["left_out"]].add(r["term"])
    return chosen


def fit(labelled: DataFrame, categories: tuple[str, ...], per_label: int = DOCUMENTS_PER_LABEL) -> Chain:
    """A chain for ``labelled(doc_id, text, <categories>)``, each category a 0 or 1.

    Rows with a null text or label are left out.  About ``per_label`` documents of
    each label of the last category are used; they are stored once, and all steps read
    them from there.  Without any labelled row, or with one label only, the chain gives
    every text the share of that label.
    """
    shared_dir(labelled.sparkSession)
    known = labelled.select("doc_id", "text", *(F.col(c).cast("long") for c in categories)).dropna()
    fold = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("chain")), F.lit(FOLDS)).alias("fold")
    sample = bounded_sample(known, categories[-1], per_label).select("text", fold, *categories).checkpoint()
    chosen = telling_words(sample, categories)
    terms = np.sort(np.array(list(set().union(*chosen.values())), np.int64).astype(np.uint64))
    every = Chain(categories, terms, ())
    telling = {left_out: np.isin(terms, np.array(list(own), np.int64).astype(np.uint64)) for left_out, own in chosen.items()}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                packed = np.packbits(every.presence(data, offsets) > 0, axis=1)
                yield pa.record_batch(
                    {
                        "fold": rows.column("fold"),
                        "packed": pa.array([p.tobytes() for p in packed], pa.binary()),
                        **{c: rows.column(c) for c in categories},
                    }
                )

    kinds = ", ".join(f"`{c}` long" for c in categories)
    rows = sample.mapInArrow(features, f"fold long, packed binary, {kinds}").toArrow()
    own_terms = terms[telling[None]]
    if not rows.num_rows:
        return Chain(categories, own_terms, tuple(np.zeros(len(own_terms) + k + 1) for k in range(len(categories))))
    bits = np.frombuffer(b"".join(rows["packed"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    presence = np.unpackbits(bits, axis=1, count=len(terms)).astype(np.float32) if len(terms) else np.zeros((rows.num_rows, 0))
    labels = np.column_stack([rows[c].to_numpy() for c in categories])
    return Chain(categories, own_terms, fit_chain(presence, labels, rows["fold"].to_numpy(), telling))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, chances) for every row of ``docs(doc_id, text)``: one chance per category, in order.

    A null text counts as an empty one, which has no words and so gets the chance of
    a text without telling words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                chances = sent.value.chances(sent.value.presence(data, offsets))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(chances.reshape(-1).astype(np.float64)), chances.shape[1])
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "chances": lists.cast(pa.list_(pa.float64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, chances array<double>")


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose last category's chance is below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                chances = sent.value.chances(sent.value.presence(data, offsets))
                yield rows.filter(pa.array(chances[:, -1] < threshold))

    return docs.mapInArrow(keep, docs.schema)
