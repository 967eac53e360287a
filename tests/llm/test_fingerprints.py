"""Weighted sampling against exact generalised Jaccard similarities."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fantasy_spark.llm import fingerprints as fp
from tests.llm.helpers import ODD, frame


def exact(a: str, b: str) -> float:
    x, y = Counter(a.split(" ")), Counter(b.split(" "))
    return sum(min(x[w], y[w]) for w in x | y) / sum(max(x[w], y[w]) for w in x | y)


def test_likeness_estimates_generalised_jaccard_similarity(spark):
    draw = random.Random(4)
    pairs = []
    for _ in range(400):
        a = [f"w{int(draw.expovariate(0.1))}" for _ in range(60)]
        b = a[: draw.randint(0, 60)] + [f"w{int(draw.expovariate(0.1))}" for _ in range(draw.randint(1, 60))]
        pairs.append((" ".join(a), " ".join(b)))
    rows = [(2 * k + side, text) for k, pair in enumerate(pairs) for side, text in enumerate(pair)]
    found = fp.fingerprints(frame(spark, rows).select("doc_id", "text"), {"text": "samples"})
    sides = [found.filter(F.col("doc_id") % 2 == s).select((F.col("doc_id") - s).alias("k"), F.col("samples").alias(f"s{s}")) for s in (0, 1)]
    near = {r["k"] // 2: r["near"] for r in sides[0].join(sides[1], "k").select("k", fp.likeness("s0", "s1").alias("near")).collect()}
    gaps = np.array([near[k] - exact(*pair) for k, pair in enumerate(pairs)])
    assert abs(gaps.mean()) < 0.02 and gaps.std() < 0.05


def test_odd_texts(spark):
    rows = frame(spark, [(k, text) for k, (_, text) in enumerate(ODD)])
    found = {r["doc_id"]: r["print"] for r in fp.fingerprints(rows, {"text": "samples"}).select("doc_id", fp.as_text("samples").alias("print")).collect()}
    assert len(found) == len(ODD) and {len(p) for p in found.values()} == {8 * fp.SAMPLES}
    assert found[0] == found[1] == found[6] and found[2] == found[3] == found[4] and len(set(found.values())) == 6
    assert fp.fingerprints(frame(spark, []), {"text": "samples"}).count() == 0


def test_a_heavier_word_is_sampled_in_proportion(monkeypatch):
    monkeypatch.setattr(fp, "SAMPLES", 4096)

    def prints(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return fp.sample_texts(data, np.array([0, len(data)]))[0]

    both, heavy = prints("b " + "a " * 9), prints("a " * 9)
    assert abs((both == heavy).mean() - 0.9) < 0.02
    assert abs((prints("a " * 3) == heavy).mean() - 1 / 3) < 0.03


def test_columns_of_a_row_keep_their_own_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fp, "ROWS_TOGETHER", 2)
    rows = frame(spark, [(k, text) for k, (_, text) in enumerate(ODD)]).select("doc_id", "text", F.reverse("text").alias("back"))
    both = {r["doc_id"]: (r["a"], r["b"]) for r in fp.fingerprints(rows, {"text": "a", "back": "b"}).collect()}
    for column, side in (("text", 0), ("back", 1)):
        alone = fp.fingerprints(rows.select("doc_id", F.col(column).alias("text")), {"text": "a"})
        assert {r["doc_id"]: r["a"] for r in alone.collect()} == {k: pair[side] for k, pair in both.items()}
