"""Token ids in ORC files, in order of document id.

Documents are split into ranges of ids, so the files follow one another in
ascending order and each can be read on its own.  A file holds one row per
document: its id, its place in the file and its token ids, which ORC stores with
integer run-length encoding.  Row indexes and a Bloom filter on ``doc_id`` let a
reader skip stripes and row groups when it looks for single documents, and
stripes are read in parallel.

The tokenizer drops white space, so a text's ids are those of its chunks between
spaces in order, and a worker encodes each distinct chunk once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fantasy_spark.llm.text_arrays import LOWER, byte_class, span_hashes, spans, text_slices
from fantasy_spark.plans.storage import shared_dir

END_OF_DOCUMENT = 1
ROWS_PER_INDEX = 1000

#: Chunks that a worker remembers, and the most ids of one; longer ones are encoded each time.
TABLE_ROWS = 1 << 21
TABLE_WIDTH = 8

_TABLES: dict[int, TokenTable] = {}
_CHUNK = byte_class((0, 9), (11, 31), (33, 255))
_LETTER = byte_class((97, 122))
_MARK = byte_class((33, 38), (40, 47), (58, 64), (91, 96), (123, 126))
_SPECIAL = b"<|"
#: A word of lower-case Latin letters, which the tokenizer never splits before it merges letters.
_PLAIN = re.compile("[a-zà-öø-įı-ɏ]+")
#: Ends the last token of each word in the vocabulary.
_WORD_END = "</w>"


class WordEncoder:
    """Encodes distinct chunks without white space."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def encode_each(self, chunks: list[str]) -> dict[str, np.ndarray]:
        found = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return {c: np.array(e.ids, np.uint32) for c, e in zip(chunks, found, strict=True)}

    def encode_words(self, words: list[str]) -> dict[str, np.ndarray]:
        """Ids of words of letters, encoded as one text and cut where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            return self.encode_each(words)
        return {w: ids[a:b] for w, a, b in zip(words, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)}

    def __call__(self, chunks: list[str]) -> list[np.ndarray]:
        words = [c for c in chunks if _PLAIN.fullmatch(c)]
        found = self.encode_words(words) if words else {}
        found |= self.encode_each([c for c in chunks if c not in found])
        return [found[c] for c in chunks]


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of texts that can be encoded on their own: (starts, ends, first part of each text).

    They end at spaces and line breaks, and where an ASCII mark other than an
    apostrophe follows a lower-case ASCII letter.
    """
    starts, ends, _ = spans(_CHUNK[data], offsets)
    cuts = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    inner = offsets[1:-1]
    if len(inner) and len(cuts):
        cuts = cuts[~np.isin(cuts, inner)]
    starts = np.sort(np.concatenate([starts, cuts]), kind="stable")
    return starts, np.sort(np.concatenate([ends, cuts]), kind="stable"), np.searchsorted(starts, offsets)


class TokenTable:
    """Ids of recent chunks in a table of fixed size, looked up for a whole slice of texts at once.

    A chunk's hash names its row, and a new chunk takes the row of an older one.
    """

    def __init__(self, encode: WordEncoder):
        self.encode = encode
        self.keys = np.zeros(TABLE_ROWS, np.uint64)
        self.counts = np.zeros(TABLE_ROWS, np.int64)
        self.ids = np.zeros((TABLE_ROWS, TABLE_WIDTH), np.uint32)

    def lookup(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text starts."""
        if _SPECIAL in data.tobytes():  # perhaps the name of a special token, which has one id as it is
            starts, ends, first = spans(_CHUNK[data], offsets)
        else:
            data = LOWER[data]
            starts, ends, first = chunk_spans(data, offsets)
        hashes = span_hashes(data, starts, ends) | np.uint64(1)
        row = (hashes >> np.uint64(64 - TABLE_ROWS.bit_length() + 1)).astype(np.int64)
        ids, counts = self.ids[row], self.counts[row]
        new = np.flatnonzero(self.keys[row] != hashes)
        long: dict[int, np.ndarray] = {}
        if len(new):
            _, at, number = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            found = self.encode([data[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            sizes = np.array([len(f) for f in found])
            padded = np.zeros((len(found), TABLE_WIDTH), np.uint32)
            kept = np.minimum(sizes, TABLE_WIDTH)
            padded[np.arange(TABLE_WIDTH) < kept[:, None]] = np.concatenate([f[:TABLE_WIDTH] for f in found])
            ids[new], counts[new] = padded[number], sizes[number]
            long = {k: found[i] for k, i in zip(new.tolist(), number.tolist(), strict=True) if sizes[i] > TABLE_WIDTH}
            short = np.flatnonzero(sizes <= TABLE_WIDTH)
            self.keys[row[at[short]]] = hashes[at[short]]
            # Two new chunks may share a row; the table then holds whichever came last in all three columns.
            self.counts[row[at[short]]], self.ids[row[at[short]]] = sizes[short], padded[short]
        out = np.empty(counts.sum(), np.uint32)
        in_table = counts <= TABLE_WIDTH
        narrow = np.repeat(in_table, counts)
        out[narrow] = ids[(np.arange(TABLE_WIDTH) < counts[:, None]) & in_table[:, None]]
        if long:
            out[~narrow] = np.concatenate([long[k] for k in sorted(long)])
        return out, np.concatenate(([0], np.cumsum(counts)))[first]


def token_table(tokenizer_json: str) -> TokenTable:
    """The table of the tokenizer that the text describes, made once per worker process."""
    key = hash(tokenizer_json)
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = TokenTable(WordEncoder(tokenizer_json))
    return _TABLES[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Writes the ids of every text of ``docs(doc_id, text)`` to ORC files under ``path``.

    Each document ends with ``END_OF_DOCUMENT``; a null text has only that id.  Rows
    are in ascending order of ``doc_id``, null ids first, and rows that share an id
    in order of their texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, place = token_table(sent.value), 0
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found, first = table.lookup(data, offsets)
                ended = np.insert(found, first[1:], END_OF_DOCUMENT).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(first + np.arange(len(first)), pa.int32()), pa.array(ended))
                places = np.arange(place, place + len(ids))
                place += len(ids)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "place": places, "ids": ids})

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, place long, ids array<int>")
        .withColumn("file_no", F.spark_partition_id())
        .write.option("compression", "zstd")
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, place, ids, file_no); a filter on ``doc_id`` skips stripes by index and Bloom filter."""
    return spark.read.schema("doc_id long, place long, ids array<int>, file_no int").orc(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document stands in the whole run of ids.

    ``start`` adds the ids of all earlier files to those of earlier rows in the
    file, so only one row per file meets in one task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "place": batch.column("place"),
                    "file_no": batch.column("file_no"),
                    "n_tokens": np.diff(ends).astype(np.int64),
                    "ids_crc32": np.array(sums, np.int64),
                }
            )

    shared_dir(tokens.sparkSession)
    rows = tokens.mapInArrow(digest, "doc_id long, place long, file_no int, n_tokens long, ids_crc32 long").checkpoint()
    in_file = Window.partitionBy("file_no").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file_no", (F.sum("total").over(in_order) - F.col("total")).alias("before"))
    return (
        rows.withColumn("so_far", F.sum("n_tokens").over(in_file))
        .join(F.broadcast(before), "file_no")
        .select(
            "doc_id",
            (F.col("before") + F.col("so_far") - F.col("n_tokens")).alias("start"),
            "n_tokens",
            "ids_crc32",
        )
    )
