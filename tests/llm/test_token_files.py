"""Token files against whole-text encoding, and chunk-wise encoding against the library."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fantasy_spark.llm import token_files
from fantasy_spark.plans.storage import run_dir
from tests.llm.helpers import ODD, frame

JSON = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
PLAIN = Tokenizer.from_str(JSON)


TEXT = st.one_of(st.text(max_size=60), st.text(alphabet="abZÉéßΣσİı.,'’!t s\n\t\u0301\xa0", max_size=60))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4))
def test_chunks_have_the_ids_of_the_whole_text(texts):
    texts += ["aé" * 30, *texts]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, first = token_files.token_table(JSON).lookup(np.frombuffer(data, np.uint8), offsets)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]


def test_positions_read_back_from_the_files(spark):
    path = run_dir(spark, "tokens-test")
    token_files.write_tokens(frame(spark, ODD), path, JSON)
    tokens = token_files.read_tokens(spark, path)
    found = sorted(token_files.token_positions(tokens).collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text) in zip(found, sorted(ODD, key=lambda r: (r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r["ids"] for r in tokens.filter("doc_id = 5").collect()] == [[*PLAIN.encode("word").ids, 1]]


def test_an_empty_table_has_no_positions(spark):
    path = run_dir(spark, "tokens-test")
    token_files.write_tokens(frame(spark, []), path, JSON)
    assert token_files.token_positions(token_files.read_tokens(spark, path)).count() == 0
