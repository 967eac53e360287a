"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad.  Its own shape and that of the lines before
and after it speak for one label, and neighbouring lines tend to share theirs.
The forward-backward algorithm gives the chance that a line is good given the
whole text; the mean of these chances, weighted by line length, is the text's
quality, which a last logistic step turns into the chance of a good document.

Only documents are labelled, so the field learns with the document's label on all
of its lines: lines that stand in both kinds of documents then say little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.linear import fit_logistic, logistic
from fantasy_spark.llm.samples import bounded_sample
from fantasy_spark.llm.text_arrays import NOT_SPACE, byte_class, span_hashes, spans, text_slices

#: Labelled documents per label that the field is fitted on.
DOCUMENTS_PER_LABEL = 3000
EPOCHS = 120
#: A document counts as good from this chance on.
THRESHOLD = 0.3

_UPPER = byte_class((65, 90))
_LETTER = byte_class((65, 90), (97, 122), (128, 255))
_DIGIT = byte_class((48, 57))
_MARK = byte_class((33, 33), (35, 38), (42, 43), (60, 62), (64, 64), (91, 96), (123, 126))
_STOP = byte_class((46, 46), (63, 63), (33, 33))
_FULL = byte_class((0, 127), (192, 255))
_LINE = np.ones(256, bool)
_LINE[10] = False
OWN_FEATURES = 12


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line, characters of each line, first line of each text); empty lines are left out."""
    starts, ends, first = spans(_LINE[data], offsets)
    if not len(starts):
        return np.zeros((0, 3 * OWN_FEATURES)), np.zeros(0), first

    def count(kind: np.ndarray) -> np.ndarray:
        so_far = np.zeros(len(data) + 1, np.int32)
        np.cumsum(kind[data], out=so_far[1:])
        return (so_far[ends] - so_far[starts]).astype(np.float64)

    chars, letters = count(_FULL), np.maximum(count(_LETTER), 1)
    word_starts, word_ends, _ = spans((NOT_SPACE & _LINE)[data], offsets)
    first_word = np.searchsorted(word_starts, np.append(starts, len(data)))
    n_words = np.maximum(np.diff(first_word), 1)
    hashes = span_hashes(data, word_starts, word_ends)
    again = np.zeros(len(hashes) + 1)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    repeated = (again[first_word[1:]] - again[np.minimum(first_word[:-1] + 1, first_word[1:])]) / n_words
    upper, marks, digits = count(_UPPER) / letters, count(_MARK) / np.maximum(chars, 1), count(_DIGIT) / np.maximum(chars, 1)
    own = np.column_stack(
        [
            upper,
            upper > 0.5,
            np.minimum(marks * 4, 1),
            marks > 0.08,
            repeated,
            repeated > 0.3,
            digits,
            np.log1p(chars) / 8,
            np.log1p(n_words) / 6,
            np.minimum(chars / n_words / 12, 2),
            _STOP[data[ends - 1]],
            n_words <= 2,
        ]
    ).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    inner = first[(first > 0) & (first < len(own))]
    before[inner], after[inner - 1] = 0, 0
    return np.column_stack([own, before, after]), chars, first


def _message(odds: np.ndarray, bond: float) -> np.ndarray:
    """What a line with ``odds`` of being good tells its neighbour, as log odds."""
    return np.logaddexp(odds + bond, 0) - np.logaddexp(odds, bond)


def marginals(evidence: np.ndarray, first: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each line is good: from it and the lines before it, and from it and those after it.

    Texts are handled side by side, one line of each at a time.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    heads, tails = first[:-1][order], first[1:][order] - 1
    active = np.searchsorted(-sizes[order], -np.arange(1, (sizes.max() if len(sizes) else 0) + 1), "right")
    forward, backward = evidence.copy(), evidence.copy()
    for place, n in enumerate(active[1:].tolist(), 1):
        at = heads[:n] + place
        forward[at] += _message(forward[at - 1], bond)
        at = tails[:n] - place
        backward[at] += _message(backward[at + 1], bond)
    return forward, backward


@dataclass(frozen=True)
class LineField:
    """Weights of the line features with the intercept last, the bond of neighbours and the last step."""

    weights: np.ndarray
    bond: float
    scale: float
    shift: float

    def quality(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The chance that each text is a good document."""
        return logistic(self.scale * self.mean_odds(*line_features(data, offsets)) + self.shift)

    def mean_odds(self, features: np.ndarray, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted mean chance of a good line; 0 for a text without lines."""
        evidence = features @ self.weights[:-1] + self.weights[-1] if len(features) else np.zeros(0)
        forward, backward = marginals(evidence, first, self.bond)
        good = np.concatenate(([0], np.cumsum(logistic(forward + backward - evidence) * chars)))
        total = np.concatenate(([0], np.cumsum(chars)))
        weight = total[first[1:]] - total[first[:-1]]
        mean = np.where(weight > 0, (good[first[1:]] - good[first[:-1]]) / np.maximum(weight, 1), 0.5)
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))


def fit_field(features: np.ndarray, chars: np.ndarray, first: np.ndarray, labels: np.ndarray, prior: float) -> LineField:
    """Maximum likelihood by gradient steps; texts weigh alike, whatever their number of lines.

    ``prior`` is the share of good documents that the last step is set to.
    """
    sizes = np.diff(first)
    y = np.repeat(labels, sizes).astype(np.float64)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    weight = np.repeat(balance / np.maximum(sizes, 1), sizes) / max(len(sizes), 1)
    x = np.column_stack([features, np.ones(len(features))])
    inner = np.ones(len(features), bool)
    inner[first[1:][sizes > 0] - 1] = False
    pair = np.flatnonzero(inner)
    theta = np.zeros(x.shape[1] + 1)
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for epoch in range(1, EPOCHS + 1):
        evidence, bond = x @ theta[:-1], theta[-1]
        forward, backward = marginals(evidence, first, bond)
        slope = np.empty_like(theta)
        slope[:-1] = x.T @ (weight * (y - logistic(forward + backward - evidence))) - 1e-4 * theta[:-1]
        a, b = forward[pair], backward[pair + 1]
        alike = logistic(bond + np.logaddexp(a + b, 0) - np.logaddexp(a, b))
        slope[-1] = (weight[pair] * (1 - alike)).sum() - 1e-2 * bond
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        theta += 0.15 * (speed / (1 - 0.9**epoch)) / (np.sqrt(size / (1 - 0.99**epoch)) + 1e-8)
    field = LineField(theta[:-1], float(theta[-1]), 1.0, 0.0)
    scale, shift = fit_logistic(field.mean_odds(features, chars, first)[:, None], labels)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    shift += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return LineField(field.weights, field.bond, float(scale), float(shift))


def fit(labelled: DataFrame, prior: float | None = None, per_label: int = DOCUMENTS_PER_LABEL) -> LineField:
    """A field for ``labelled(doc_id, text, quality)`` with quality 1 for good documents and 0 for bad ones.

    ``prior`` is the share of good documents to expect; by default that of ``labelled``.

    Rows with a null text or label are left out, and about ``per_label`` documents of
    each label are used.  Without labelled rows every document gets the chance 0.5.
    """
    known = labelled.select("doc_id", "text", F.col("quality").cast("long").alias("quality")).dropna()
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                features, chars, first = line_features(data, offsets)
                both = np.column_stack([features, chars]).astype("<f4")
                own = [both[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch({"quality": rows.column("quality"), "lines": pa.array(own, pa.binary())})

    rows = bounded_sample(known, "quality", per_label).select("text", "quality").mapInArrow(describe, "quality long, lines binary").toArrow()
    if not rows.num_rows:
        return LineField(np.zeros(3 * OWN_FEATURES + 1), 0.0, 1.0, 0.0)
    lines = rows["lines"].to_pylist()
    width = 3 * OWN_FEATURES + 1
    both = np.frombuffer(b"".join(lines), "<f4").reshape(-1, width).astype(np.float64)
    first = np.cumsum([0, *(len(own) // 4 // width for own in lines)])
    if prior is None:
        prior = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    return fit_field(both[:, :-1], both[:, -1], first, rows["quality"].to_numpy(), prior)


def score(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) for every row of ``docs(doc_id, text)``; a null text counts as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": sent.value.quality(data, offsets)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double")


def drop_bad(docs: DataFrame, field: LineField, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is at least ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                yield rows.filter(pa.array(sent.value.quality(data, offsets) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
