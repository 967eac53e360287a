"""Benchmark passages in training documents, found through a positional inverted index.

``build_index`` turns documents into stored segments of about a megabyte of text.
A segment holds the postings of each of its terms: the sorted positions at which
the term stands.  It is built without a shuffle and can be searched for any
benchmark later.

``find_passages`` looks for windows of consecutive benchmark words.  It starts from
the postings of a window's rarest term over the whole index, moves them back by
the term's place in the window, and intersects them with the postings of the next
rarest term, moved likewise, until the list is empty or all terms agree.  A
window whose words all lie within ``slop`` places of their expected ones is a
proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.text_arrays import ALPHANUMERIC, text_slices, words
from fantasy_spark.plans.storage import shared_dir

WINDOW = 10
SLOP = 2
#: Characters of benchmark text that are sent to the workers at once; more are searched block by block.
BLOCK_CHARS = 20_000_000

#: Ids of contaminated documents that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 5_000_000

INDEX_SCHEMA = "segment long, doc_ids array<long>, first_words binary, terms binary, first_postings binary, positions binary"
MATCH_SCHEMA = "segment long, row int, hit array<int>, items array<long>, near_items array<long>"


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Stores the postings of all words of ``docs(doc_id, text)`` under ``path``; one row per segment.

    Words are runs of digits, ASCII letters and non-ASCII characters, in lower case
    for ASCII letters.  Rows without words, or with a null text, are listed in their
    segment without postings.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                terms, first = words(data, offsets, ALPHANUMERIC)
                order = np.argsort(terms, kind="stable").astype(np.int32)
                ordered = terms[order]
                new = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])
                yield pa.record_batch(
                    {
                        "segment": pa.array([segment], pa.int64()),
                        "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "first_words": [first.astype("<i8").tobytes()],
                        "terms": [ordered[new].astype("<u8").tobytes()],
                        "first_postings": [np.append(new, len(ordered)).astype("<i4").tobytes()],
                        "positions": [order.astype("<i4").tobytes()],
                    }
                )
                segment += 1

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX_SCHEMA)
    rows.write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


class Postings:
    """The postings of one segment."""

    def __init__(self, row: dict):
        self.first_words = np.frombuffer(row["first_words"], "<i8")
        self.terms = np.frombuffer(row["terms"], "<u8")
        self.first = np.frombuffer(row["first_postings"], "<i4").astype(np.int64)
        self.positions = np.frombuffer(row["positions"], "<i4").astype(np.int64)
        self.keys: np.ndarray | None = None

    def places(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each wanted term in this segment, and whether it is there."""
        if not len(self.terms):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        return at, self.terms[at] == wanted

    def distance(self, term: np.ndarray, position: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How far each position is from the nearest posting of its term between ``low`` and ``high``."""
        if self.keys is None:
            number = np.repeat(np.arange(len(self.terms)), np.diff(self.first))
            self.keys = (number << 32) + self.positions
        key = (term << 32) + position
        at = np.searchsorted(self.keys, key)
        after, before = self.positions[np.minimum(at, len(self.positions) - 1)], self.positions[np.maximum(at, 1) - 1]
        return np.minimum(
            np.where((at < self.first[term + 1]) & (after < high), after - position, 1 << 30),
            np.where((at > self.first[term]) & (before >= low), position - before, 1 << 30),
        )


class Windows:
    """Distinct windows of benchmark words with the items that hold them."""

    def __init__(self, items: pa.Table, size: int):
        terms, lengths, owners = [], [], []
        for batch in items.to_batches():
            for rows, data, offsets in text_slices(batch, "text"):
                own, first = words(data, offsets, ALPHANUMERIC)
                for item, a, b in zip(rows.column("item_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    if b == a or item is None:
                        continue
                    n = min(size, b - a)
                    view = np.lib.stride_tricks.sliding_window_view(own[a:b], n)
                    terms.append(np.pad(view, ((0, 0), (0, size - n))))
                    lengths.append(np.full(len(view), n))
                    owners.append(np.full(len(view), item))
        self.size = size
        every = np.concatenate([*terms, np.zeros((0, size), np.uint64)])
        length = np.concatenate([*lengths, np.zeros(0, np.int64)])
        keyed = np.column_stack([every, length.astype(np.uint64)])
        distinct, number = np.unique(keyed, axis=0, return_inverse=True)
        self.terms, self.length = distinct[:, :size], distinct[:, size].astype(np.int64)
        order = np.argsort(number.reshape(-1), kind="stable")
        self.items = np.concatenate([*owners, np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.first_item = np.searchsorted(number.reshape(-1)[order], np.arange(len(distinct) + 1))
        used = np.arange(size) < self.length[:, None]
        self.vocabulary = np.unique(self.terms[used])
        self.order = np.where(used, np.arange(size), -1)

    def rarest_first(self, frequency: np.ndarray) -> None:
        """Orders the places of each window by how often their terms stand in the index."""
        used = np.arange(self.size) < self.length[:, None]
        if len(self.vocabulary):
            n = frequency[np.minimum(np.searchsorted(self.vocabulary, self.terms), len(self.vocabulary) - 1)]
            order = np.argsort(np.where(used, n, np.iinfo(np.int64).max), axis=1, kind="stable")
            self.order = np.where(np.arange(self.size) < self.length[:, None], order, -1)

    def search(self, postings: Postings, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, start, exact) of every match in a segment."""
        at, there = postings.places(self.vocabulary)
        if not there.any() or not len(self.terms):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(0, bool)
        known = np.minimum(np.searchsorted(self.vocabulary, self.terms), len(self.vocabulary) - 1)
        used = np.arange(self.size) < self.length[:, None]
        window = np.flatnonzero((there[known] | ~used).all(1))
        term = at[known]
        anchor = term[window, self.order[window, 0]]
        n = postings.first[anchor + 1] - postings.first[anchor]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = postings.positions[np.repeat(postings.first[anchor], n) + within] - np.repeat(self.order[window, 0], n)
        window = np.repeat(window, n)
        doc = np.searchsorted(postings.first_words, start, "right")
        ends = np.searchsorted(postings.first_words, start + self.length[window] - 1, "right")
        inside = (start >= 0) & (doc == ends)
        window, start = window[inside], start[inside]
        exact = np.ones(len(window), bool)
        for k in range(1, self.size):
            place = self.order[window, k]
            due = np.flatnonzero(place >= 0)
            if not len(due):
                break
            off = np.zeros(len(window), np.int64)
            # A document's words lie between its first one and that of the next document.
            doc = np.searchsorted(postings.first_words, start[due], "right")
            low, high = postings.first_words[doc - 1], postings.first_words[doc]
            off[due] = postings.distance(term[window[due], place[due]], start[due] + place[due], low, high)
            keep = off <= slop
            window, start, exact = window[keep], start[keep], (exact & (off == 0))[keep]
        return window, start, exact


def _frequencies(index: DataFrame, windows: Windows) -> np.ndarray:
    """How often each term of the windows stands in the whole index."""
    sent = index.sparkSession.sparkContext.broadcast(windows.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, first = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["first_postings"], "<i4")
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                    total += np.where(terms[at] == wanted, first[at + 1] - first[at], 0)
        yield pa.record_batch({"term": np.arange(len(wanted)), "n": total})

    found = (
        index.select("terms", "first_postings").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    )
    frequency = np.zeros(len(windows.vocabulary), np.int64)
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    return frequency


def _matches(index: DataFrame, windows: Windows, slop: int) -> DataFrame:
    """One row per document with matches: hit words and the items matched exactly or nearly."""
    sent = index.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            for row in batch.to_pylist():
                postings = Postings(row)
                window, start, exact = own.search(postings, slop)
                doc = np.searchsorted(postings.first_words, start, "right") - 1
                out = []
                for d in np.unique(doc).tolist():
                    mine = np.flatnonzero(doc == d)
                    full = mine[exact[mine]]
                    hit = {p for w, s in zip(window[full].tolist(), start[full].tolist(), strict=True) for p in range(s, s + own.length[w])}
                    named = [
                        sorted({i for w in np.unique(window[some]).tolist() for i in own.items[own.first_item[w] : own.first_item[w + 1]].tolist()})
                        for some in (full, mine)
                    ]
                    out.append({"segment": row["segment"], "row": d, "hit": sorted(hit), "items": named[0], "near_items": named[1]})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=_MATCH_ARROW)

    return index.select("segment", "first_words", "terms", "first_postings", "positions").mapInArrow(search, MATCH_SCHEMA)


_MATCH_ARROW = pa.schema(
    [
        ("segment", pa.int64()),
        ("row", pa.int32()),
        ("hit", pa.list_(pa.int32())),
        ("items", pa.list_(pa.int64())),
        ("near_items", pa.list_(pa.int64())),
    ]
)


def find_passages(index: DataFrame, benchmark: DataFrame, size: int = WINDOW, slop: int = SLOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per indexed document: (doc_id, n_words, n_hit, items, near_items).

    ``n_hit`` counts the words inside exact occurrences of windows of ``size`` words
    of ``benchmark(item_id, text)``; an item with fewer words is one window, and one
    without words or id has none.  ``items`` are the ids of items with exact
    occurrences, ``near_items`` those with proximity matches, exact ones included.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    found = None
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = Windows(part.toArrow(), size)
        windows.rarest_first(_frequencies(index, windows))
        matches = _matches(index, windows, slop)
        found = matches if found is None else found.unionByName(matches)

    def merged(name: str):
        return F.array_distinct(F.flatten(F.collect_list(name))).alias(name)

    hits = found.groupBy("segment", "row").agg(merged("hit"), merged("items"), merged("near_items"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.diff(np.frombuffer(row["first_words"], "<i8"))
                yield pa.record_batch(
                    {
                        "segment": np.full(len(n), row["segment"]),
                        "row": np.arange(len(n), dtype=np.int32),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "n_words": n,
                    }
                )

    docs = index.select("segment", "doc_ids", "first_words").mapInArrow(lengths, "segment long, row int, doc_id long, n_words long")
    none = F.array().cast("array<long>")
    return docs.join(hits, ["segment", "row"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, path: str, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no exact occurrence of a benchmark window.

    The index is stored under ``path``.  Rows that share an id go together when one of
    them is hit; rows with a null id stay.
    """
    shared_dir(docs.sparkSession)
    hit = find_passages(build_index(docs, path), benchmark, size, slop=0).filter("n_hit > 0 and doc_id is not null")
    ids = hit.select(F.col("doc_id").alias("hit_id")).distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"] == ids["hit_id"], "left_anti")
