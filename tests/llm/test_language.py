"""Language identification on made-up languages and odd rows."""

from __future__ import annotations

import random

import numpy as np

from fantasy_spark.llm import language
from tests.llm.helpers import ODD, frame

SYLLABLES = {"xa": ["tho", "ing", "wha", "ed"], "xb": ["éau", "oux", "tré", "que"], "xc": ["sch", "ung", "ßer", "ach"]}


def sentences(lang: str, n: int, seed: int) -> list[str]:
    """Made-up prose of a made-up language."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(SYLLABLES[lang], k=2)) for _ in range(12)) for _ in range(n)]


def test_held_out_texts_get_their_language(spark):
    train = [(k, t, lang) for lang in SYLLABLES for k, t in enumerate(sentences(lang, 60, 1))]
    trees = language.fit(frame(spark, train))
    assert trees.names == ["xa", "xb", "xc"]
    test = [(k, t, lang) for lang in SYLLABLES for k, t in enumerate(sentences(lang, 20, 2))]
    texts = [(i, t) for i, (_, t, _) in enumerate(test)]
    found = {r["doc_id"]: r for r in language.predict(frame(spark, texts), trees).collect()}
    assert [found[i]["lang_pred"] for i in range(len(test))] == [lang for _, _, lang in test]
    assert all(0.5 < r["score"] <= 1 for r in found.values())


def test_odd_rows_and_empty_tables(spark):
    trees = language.fit(frame(spark, [(1, "tho ing", "xa"), (2, None, "xb"), (3, "éau", None)]))
    assert trees.names == ["xa"]
    rows = language.predict(frame(spark, ODD), trees).collect()
    assert len(rows) == len(ODD)
    unknown = {r["doc_id"] for r in rows if r["lang_pred"] == "und"}
    assert unknown == {2, 3, 4}
    assert all(r["score"] == 0 for r in rows if r["lang_pred"] == "und")
    assert language.predict(frame(spark, []), trees).count() == 0
    none = language.fit(frame(spark, []))
    assert {r["lang_pred"] for r in language.predict(frame(spark, ODD), none).collect()} == {"und"}


def test_code_lengths_are_those_of_escape_method_c():
    size = language.SYMBOLS
    counts = {(0, 0, 0, 2): 3, (0, 0, 0, 3): 1}
    seen = np.array([((a * size + b) * size + c) * size + d for a, b, c, d in counts])
    bits = language.code_lengths(seen, np.array(list(counts.values())), 1)[:, 0]
    assert np.isclose(bits[2], -np.log2(3 / 6))
    # After context 0 0 0, symbol 4 escapes four times, each with 2 distinct symbols of 4, and is then one of all.
    assert np.isclose(bits[4], -np.log2((2 / 6) ** 4 / size), atol=1e-4)
    # Contexts end with their nearest symbol; one that was never seen costs nothing to leave.
    assert np.isclose(bits[(7 * size) * size + 2], -np.log2(3 / 6), atol=1e-4)
    chances = 2.0 ** -bits.reshape(-1, size)
    assert (chances.sum(1) <= 1 + 1e-4).all()
