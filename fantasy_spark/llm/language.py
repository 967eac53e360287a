"""Language identification by prediction by partial matching.

For each language, the bytes of sample texts fill a context tree of order 3: how
often each byte followed each context of up to three bytes.  The code length of a
byte is found at the longest context that has seen it, after paying the escape
probability of every longer context (escape method C: a context with ``n``
observations of ``d`` distinct bytes escapes with probability ``d / (n + d)``).
The counts are frozen, so a code length depends on four bytes only and each
worker expands the trees into one table of exact code lengths.  A text gets the
language that encodes it in the fewest bits.

Letters count in lower case, and each run of other ASCII characters counts as one
gap, so layout, digits and punctuation do not speak for a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.samples import bounded_sample
from fantasy_spark.llm.text_arrays import LOWER, byte_class, text_slices

#: Sample texts per language that the trees are built from.
TEXTS_PER_LANGUAGE = 3000
#: Symbols that the trees tell apart: gap, rare byte and the most frequent letter bytes.
SYMBOLS = 48
CONTEXT = 3
UNKNOWN = "und"

_LETTER = byte_class((97, 122), (128, 255))
_TABLES: dict[int, np.ndarray] = {}


def _windows(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter or gap with its context as one number, and the first of each text.

    A text starts after a gap, so contexts never reach into the text before it.
    """
    data = LOWER[data]
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    n_before = np.concatenate(([0], np.cumsum(keep)))
    first = n_before[offsets]
    codes = np.where(letter, symbols[data], 0)[keep].astype(np.int64)
    place = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    number = codes.copy()
    for back in range(1, CONTEXT + 1):
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back] if len(codes) > back else codes[:0]
        earlier[place < back] = 0
        number += earlier * SYMBOLS**back
    return number, first


def _count_windows(batches: Iterator[pa.RecordBatch], symbols: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            number, first = _windows(data, offsets, symbols)
            lang = np.repeat(rows.column("lang_no").to_numpy(zero_copy_only=False), np.diff(first))
            seen, n = np.unique(lang * SYMBOLS ** (CONTEXT + 1) + number, return_counts=True)
            yield pa.record_batch({"seen": seen.astype(np.int64), "n": n.astype(np.int64)})


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, _ in text_slices(batch, "text"):
            n = np.bincount(LOWER[data], minlength=256)
            yield pa.record_batch({"byte": np.arange(256), "n": n.astype(np.int64)})


def code_lengths(seen: np.ndarray, n: np.ndarray, languages: int) -> np.ndarray:
    """Bits of every symbol after every context, one column per language."""
    full = np.zeros((languages, SYMBOLS ** (CONTEXT + 1)), np.float32)
    full.reshape(-1)[seen] = n
    table = np.empty((full.shape[1], languages), np.float32)
    for lang, counts in enumerate(full):
        chance = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for order in range(CONTEXT + 1):
            of_order = counts.reshape(-1, SYMBOLS ** (order + 1)).sum(0).reshape(-1, SYMBOLS)
            total = of_order.sum(1, keepdims=True)
            distinct = (of_order > 0).sum(1, keepdims=True)
            room = np.maximum(total + distinct, 1)
            shorter = np.resize(chance, of_order.shape)
            escape = np.where(total > 0, distinct / room, 1)
            chance = np.where(of_order > 0, of_order / room, escape * shorter).astype(np.float32)
        table[:, lang] = -np.log2(chance.reshape(-1))
    return table


class ContextTrees:
    """Frozen context trees of several languages, small enough to send to every worker."""

    def __init__(self, names: list[str], symbols: np.ndarray, seen: np.ndarray, n: np.ndarray):
        self.names, self.symbols, self.seen, self.n = names, symbols, seen, n
        self.key = hash((tuple(names), int(seen.sum()), int(n.sum()), len(seen)))

    def table(self) -> np.ndarray:
        """The code lengths, expanded once per worker process."""
        if self.key not in _TABLES:
            _TABLES.clear()
            _TABLES[self.key] = code_lengths(self.seen, self.n, len(self.names))
        return _TABLES[self.key]

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text (rows) in each language (columns)."""
        number, first = _windows(data, offsets, self.symbols)
        out = np.zeros((len(offsets) - 1, len(self.names)))
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            out[filled] = np.add.reduceat(self.table()[number], first[filled], axis=0, dtype=np.float64)
        return out


def fit(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from ``texts(doc_id, text, lang)``; rows with a null language or text are left out.

    A sample of about ``per_language`` texts of each language is read; what returns
    to the driver is bounded by the number of distinct four-symbol windows.
    """
    known = texts.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sample = bounded_sample(known, "lang", per_language)
    names = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    totals = (
        sample.select("text")
        .mapInArrow(_count_bytes, "byte long, n long")
        .groupBy("byte")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    letters = sorted((r for r in totals if r["n"] and _LETTER[r["byte"]]), key=lambda r: (-r["n"], r["byte"]))
    symbols = np.ones(256, np.int64)
    for code, r in enumerate(letters[: SYMBOLS - 2], 2):
        symbols[r["byte"]] = code
    lang_no = F.array_position(F.lit(names), F.col("lang")) - 1 if names else F.lit(0)
    counted = (
        sample.select("text", lang_no.cast("long").alias("lang_no"))
        .mapInArrow(lambda it: _count_windows(it, symbols), "seen long, n long")
        .groupBy("seen")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return ContextTrees(names, symbols, counted["seen"].to_numpy(), counted["n"].to_numpy())


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs(doc_id, text)``.

    ``score`` is the share of the best language in the posterior of equally likely
    languages.  A text that is null or has no letter is ``und`` with score 0, and so
    is every text when the trees know no language.  Equal code lengths give the
    first language in alphabetical order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                known = rows.column("has_letter").to_numpy(zero_copy_only=False) & bool(model.names)
                best, share = np.zeros(len(known), np.int64), np.zeros(len(known))
                if model.names:
                    bits = model.bits(data, offsets)
                    best = bits.argmin(1)
                    share = 1 / np.exp2(np.minimum(bits.min(1)[:, None] - bits, 0)).sum(1)
                names = np.array([*model.names, UNKNOWN], object)
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id"),
                        "lang_pred": pa.array(names[np.where(known, best, len(model.names))], pa.string()),
                        "score": np.where(known, share, 0.0),
                    }
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter).mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )
