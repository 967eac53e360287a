"""Rearranges documents so that a model learns to fill in a missing middle part.

A text is cut between lines into prefix, middle and suffix.  The middle goes last,
after a marker, with the suffix either between the two (``psm``) or first (``spm``).
Cuts are drawn from a hash of the document's id, so every run gives the same ones.
A skip list over the lines turns the two line numbers into places in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.skip_list import SkipList

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, how many are rearranged, and how many of those start with the suffix.
REARRANGED = 100
SUFFIX_FIRST = 50
#: Texts that a task holds at once, at most.
BATCH_BYTES = 1 << 24


def line_lengths(text: str) -> np.ndarray:
    """The code points of each line, its line break included."""
    parts = text.split("\n")
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    lengths[:-1] += 1
    return lengths if lengths[-1] else lengths[:-1]


def rearrange(text: str, draws: list[int], rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, code points of the prefix and of the middle, new text) by four drawn numbers.

    A text that is empty or holds a marker stays as it is, in the form ``plain``.
    """
    lengths = line_lengths(text)
    n = len(lengths)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rearranged:
        return n, "plain", None, None, text
    lines = SkipList(lengths)
    first, last = (lines.point(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: str, form: str) -> Column:
    """The text from before, rebuilt from its rearranged form."""

    def between(mark: str, after_it: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), after_it, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(F.col(output))
    )


def fill_in_middle(docs: DataFrame, seed: int = 7, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of ``docs(doc_id, text)``.

    ``n`` counts the lines.  Null texts count as empty ones and null ids as an empty id;
    rows that share an id are cut by the same drawn numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size = [], [], 0
            for doc_id, text, own in zip(*(batch.column(c) for c in ("doc_id", "text", "draws")), strict=True):
                ids.append(doc_id.as_py())
                held.append(rearrange(text.as_py() or "", own.as_py(), rearranged, suffix_first))
                size += len(held[-1][-1])
                if size > BATCH_BYTES:
                    yield _batch(ids, held)
                    ids, held, size = [], [], 0
            yield _batch(ids, held)

    return docs.select(F.col("doc_id").cast("long"), "text", draws.alias("draws")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def _batch(ids: list, found: list[tuple]) -> pa.RecordBatch:
    kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
    columns = zip(*found, strict=True) if found else [()] * len(kinds)
    return pa.record_batch({"doc_id": pa.array(ids, pa.int64())} | {k: pa.array(v, t) for (k, t), v in zip(kinds.items(), columns, strict=True)})
