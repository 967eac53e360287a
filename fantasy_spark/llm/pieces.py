"""Encoding and decoding with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once.  At each character it
follows its output links to every piece that ends there, and each of them may
improve the best score of that position, so one pass finds the segmentation with
the highest total score.  Characters without a piece of their own are written as
byte pieces, so decoding gives back the exact text.

Pieces hold the space mark only in front, so the best segmentation of a text is
that of its chunks, each from a space to the next one, and a worker segments each
distinct chunk once.  A model with other pieces gets whole texts as chunks.

A model built by merging pairs stores the rank of each merge instead of a log
probability.  Frequencies of words fall about as one over their rank, so such a
rank ``r`` counts as ``-log(r + 1)`` less a constant.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.chunk_cache import ChunkCache
from fantasy_spark.llm.text_arrays import text_slices

SPACE = "▁"
#: Score of each byte of a character that has no piece; below that of any piece.
BYTE_SCORE = -50.0

_CODECS: dict[int, PieceCodec] = {}


@dataclass(frozen=True)
class Pieces:
    """Texts and scores of a model's ordinary pieces, and the ids of its 256 byte pieces."""

    ids: list[int]
    texts: list[str]
    scores: list[float]
    byte_ids: list[int]


def load_pieces(path: str) -> Pieces:
    """Reads a model file; it must have byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(len(model))
    byte_ids = [i for i in every if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    ids = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        place = {s: r for r, s in enumerate(sorted(set(scores), reverse=True))}
        scores = [-math.log(place[s] + 2) - math.log(math.log(len(ids) + 2)) for s in scores]
    return Pieces(ids, [model.id_to_piece(i) for i in ids], scores, byte_ids)


class PieceCodec:
    """Encodes texts to piece ids and back."""

    def __init__(self, pieces: Pieces):
        import ahocorasick

        self.byte_ids = pieces.byte_ids
        self.automaton = ahocorasick.Automaton()
        for i, text, score in zip(pieces.ids, pieces.texts, pieces.scores, strict=True):
            self.automaton.add_word(text, (i, len(text), score))
        self.automaton.make_automaton()
        self.bytes_of = {i: t.replace(SPACE, " ").encode() for i, t in zip(pieces.ids, pieces.texts, strict=True)}
        self.bytes_of.update((i, bytes([b])) for b, i in enumerate(pieces.byte_ids))
        cut = not any(SPACE in t.lstrip(SPACE) for t in pieces.texts)
        alone = not any("\n" in t and len(t) > 1 for t in pieces.texts)
        self.chunks = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if cut and alone else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if cut else "(?s:.+)")
        self.cache = ChunkCache(lambda chunks: map(self.best, chunks))

    def char_bytes(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.replace(SPACE, " ").encode()]

    def best(self, chunk: str) -> bytes:
        """Ids of the segmentation with the highest score; of equal ones, that with the longer last piece."""
        n = len(chunk)
        score, step, piece = [0.0] + [None] * n, [0] * (n + 1), [0] * (n + 1)
        at = 0

        def close(position: int) -> None:
            nonlocal at
            while at < position:
                at += 1
                if score[at] is None:
                    score[at] = score[at - 1] + BYTE_SCORE * len(chunk[at - 1].encode())
                    step[at], piece[at] = 1, -1

        for end, (i, length, worth) in self.automaton.iter(chunk):
            close(end)
            total = score[end + 1 - length] + worth
            if score[end + 1] is None or total > score[end + 1]:
                score[end + 1], step[end + 1], piece[end + 1] = total, length, i
        close(n)
        ids: list[int] = []
        while n:
            ids += [piece[n]] if piece[n] >= 0 else self.char_bytes(chunk[n - 1])[::-1]
            n -= step[n]
        return np.array(ids[::-1], "<i4").tobytes()

    def split(self, text: str) -> list[str]:
        return self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers; a text that holds the space mark keeps it as bytes."""
        marked = {k: t for k, t in enumerate(texts) if SPACE in t}
        found = self.cache.encode([[] if k in marked else self.split(t) for k, t in enumerate(texts)])
        mark = np.array([self.byte_ids[b] for b in SPACE.encode()], "<i4").tobytes()
        for k, text in marked.items():
            first, *rest = text.split(SPACE)
            parts = [SPACE + first.replace(" ", SPACE), *(part.replace(" ", SPACE) for part in rest)]
            found[k] = mark.join(self.cache.encode([self.chunks.findall(part) for part in parts]))
        return found

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` were made from."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode()[1:]


def codec(pieces: Pieces) -> PieceCodec:
    """The codec of ``pieces``, built once per worker process."""
    key = hash((len(pieces.ids), tuple(pieces.texts[:100]), tuple(pieces.scores[-100:])))
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(pieces)
    return _CODECS[key]


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_pieces, pieces, round_trip) for every row of ``docs(doc_id, text)``.

    ``round_trip`` tells whether decoding ``pieces`` gave the text back.  A null or
    empty text has no pieces.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(sent.value)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                ids = own.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id"),
                        "n_pieces": np.diff(ends).astype(np.int64),
                        "pieces": pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                        ),
                        "round_trip": pa.array([own.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_()),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_pieces long, pieces array<int>, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, text) from ``encoded(doc_id, pieces)``; null pieces give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(sent.value)
        for batch in batches:
            texts = [None if i is None else own.decode(np.array(i, "<i4").tobytes()) for i in batch.column("pieces").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(decode, "doc_id long, text string")
