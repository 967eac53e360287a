"""Piece encoding against an exhaustive search, and exact round trips."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fantasy_spark.llm import pieces
from tests.llm.helpers import ODD, frame

MODEL = pieces.load_pieces(str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"))
SMALL = pieces.Pieces(
    list(range(256, 264)), ["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁▁"], [-3.0, -2.0, -2.5, -3.5, -4.0, -3.0, -4.6, -9.0], list(range(256))
)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab cé\n", max_size=14))
def test_the_best_segmentation_is_found(text):
    known = dict(zip(SMALL.texts, SMALL.scores, strict=True))
    whole = "▁" + text.replace(" ", "▁") if text else ""

    @cache
    def best(end: int) -> float:
        if not end:
            return 0.0
        ways = [best(end - len(p)) + s for p, s in known.items() if whole[:end].endswith(p)]
        if whole[end - 1] not in known:
            ways.append(best(end - 1) + pieces.BYTE_SCORE * len(whole[end - 1].encode()))
        return max(ways)

    ids = np.frombuffer(pieces.PieceCodec(SMALL).encode([text])[0], "<i4").tolist()
    worth = {**dict.fromkeys(range(256), pieces.BYTE_SCORE), **dict(zip(SMALL.ids, SMALL.scores, strict=True))}
    assert abs(sum(worth[i] for i in ids) - best(len(whole))) < 1e-6


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text(alphabet="ab ▁\n  é🙂", max_size=40)))
def test_decoding_gives_the_text_back(text):
    codec = pieces.codec(MODEL)
    assert codec.decode(codec.encode([text])[0]) == text


def test_documents_and_back(spark):
    encoded = pieces.encode_documents(frame(spark, ODD), MODEL)
    rows = encoded.collect()
    assert len(rows) == len(ODD)
    assert all(r["round_trip"] and r["n_pieces"] == len(r["pieces"]) for r in rows)
    assert {r["doc_id"] for r in rows if not r["n_pieces"]} == {2, 3}
    back = pieces.decode_pieces(encoded, MODEL).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in back) == sorted((i or 0, t or "") for i, t in ODD)
    assert pieces.encode_documents(frame(spark, []), MODEL).count() == 0
