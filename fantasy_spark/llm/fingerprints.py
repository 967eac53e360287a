"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs.  For each sample of a
fingerprint, a word draws r and c from the gamma distribution of shape 2 and b evenly from
0 to 1, always the same in every text.  Its weight w is lowered to the next step
y = exp(r * (t - b)) of the word's own random grid, and the word with the lowest
c / (y * exp(r)) is sampled, together with t.  Two texts have the same sample with a chance
equal to their generalised Jaccard similarity: the sum over all words of the lower
weight, divided by that of the higher one.

What a word draws depends on the word and its weight alone, so texts are taken together
and each pair of word and weight among them is drawn once.  The draws are made on Arrow
batches: built-in functions draw again for every text, which takes several times as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.text_arrays import NOT_SPACE, mix, text_slices, words

#: Samples of a fingerprint.
SAMPLES = 128
#: Bytes and rows of text taken together, samples drawn at once and words drawn for at once; they bound a task's memory.
TOGETHER_BYTES = 4 << 20
ROWS_TOGETHER = 1000
DRAWN_AT_ONCE = 8
WORDS_AT_ONCE = 1 << 14

_STEP = 0x9E3779B97F4A7C15
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
#: Draws from the exponential distribution by 16 even bits; the sum of two has the gamma distribution of shape 2.
_EXPONENTIAL = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def draw(terms: np.ndarray, log_weights: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """(value, t) that each word draws for one sample; the word with the lowest value is chosen."""
    drawn = mix(terms + np.uint64((sample + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
    parts = _EXPONENTIAL[drawn.view(np.uint16).reshape(-1, 4)]
    r, c = parts[:, 0] + parts[:, 1], parts[:, 2] + parts[:, 3]
    b = ((drawn * _OTHER) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
    t = np.floor(log_weights / r + b)
    return c * np.exp(r * (b - t - 1)), t


def sample_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``SAMPLES`` names per text; zeros for a text without words."""
    terms, first = words(data, offsets, NOT_SPACE)
    found = np.zeros((len(offsets) - 1, SAMPLES), np.int32)
    if not len(terms):
        return found
    text = np.repeat(np.arange(len(found)), np.diff(first))
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    starts = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))))
    weights = np.diff(np.append(starts, len(terms)))
    terms, text = terms[starts], text[starts]
    keys = mix(terms) + weights.astype(np.uint64) * np.uint64(_STEP)
    _, once, pair = np.unique(keys, return_index=True, return_inverse=True)
    own, log_weights = terms[once], np.log(weights[once]).astype(np.float32)
    filled, begins = np.unique(text, return_index=True)
    for start in range(0, SAMPLES, DRAWN_AT_ONCE):
        # Values above 0 are ordered like their bits; the low half tells which word drew one.
        values = np.empty((DRAWN_AT_ONCE, len(own)), np.uint64)
        for a in range(0, len(own), WORDS_AT_ONCE):
            some = slice(a, a + WORDS_AT_ONCE)
            for k in range(DRAWN_AT_ONCE):
                values[k, some] = draw(own[some], log_weights[some], start + k)[0].view(np.uint32)
        values <<= np.uint64(32)
        values |= np.arange(len(own), dtype=np.uint64)
        for k in range(DRAWN_AT_ONCE):
            chosen = (np.minimum.reduceat(values[k].take(pair), begins) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            word = own[chosen]
            t = draw(word, log_weights[chosen], start + k)[1]
            found[filled, start + k] = mix(word + t.astype(np.uint64) * _OTHER) >> np.uint64(33)
    return found


def side_by_side(batch: pa.RecordBatch, columns: list[str]) -> pa.RecordBatch:
    """All ``columns`` of a batch as one column ``text``, row by row, so that like texts of a row share their draws."""
    ends = pa.concat_arrays([batch.column(c).cast(pa.large_string()) for c in columns])
    order = np.arange(len(ends)).reshape(len(columns), -1).T.reshape(-1)
    return pa.record_batch({"text": ends.take(pa.array(order))})


def fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with the fingerprint of each text column of ``columns`` in its place, under the name it is mapped to.

    Words are separated by ASCII white space, and ASCII letters count in lower case.  A null
    text counts as an empty one; all texts without words are alike.  Every row is read
    by itself, so repeated rows and null keys stay as they are.
    """
    others = [c for c in texts.columns if c not in columns]
    kept = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_TOGETHER):
                batch = whole.slice(start, ROWS_TOGETHER)
                slices = text_slices(side_by_side(batch, list(columns)), "text", TOGETHER_BYTES)
                found = np.concatenate([sample_texts(data, offsets) for _, data, offsets in slices])
                ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SAMPLES)
                prints = {
                    name: pa.ListArray.from_arrays(ends, pa.array(found[k :: len(columns)].reshape(-1)))
                    for k, name in enumerate(columns.values())
                }
                yield pa.record_batch({c: batch.column(c) for c in others} | prints)

    schema = ", ".join(filter(None, [kept, *(f"`{name}` array<int>" for name in columns.values())]))
    return texts.select(*others, *columns).mapInArrow(read, schema)


def as_text(samples: str) -> Column:
    """A fingerprint as a string of eight hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """The share of equal samples, which estimates the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(SAMPLES)
