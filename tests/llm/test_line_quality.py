"""The line field against exhaustive sums, and on made-up good and bad documents."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from fantasy_spark.llm import line_quality as lines
from tests.llm.helpers import ODD, frame

SCHEMA = "doc_id long, text string, quality int, lines string, chars long"


def documents(n: int, seed: int) -> list[tuple]:
    """Made-up documents; bad ones are shouted, full of marks or repeat one word."""
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        good = draw.random() < 0.7
        text = []
        for _ in range(draw.randint(1, 8)):
            words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(4, 14))]
            kind = 0 if good else draw.randint(1, 3)
            text.append([" ".join(words) + ".", " ".join(words).upper() + "!!", "*** ".join(words), " ".join(words[:1] * 9)][kind])
        rows.append((k, "\n".join(text), int(good)))
    return rows


def test_marginals_are_those_of_all_labellings():
    draw = np.random.default_rng(2)
    evidence, bond, first = draw.normal(size=9), 0.8, np.array([0, 4, 4, 5, 9])
    forward, backward = lines.marginals(evidence, first, bond)
    for a, b in zip(first[:-1], first[1:], strict=True):
        total, good = 0.0, np.zeros(b - a)
        for labels in product((0, 1), repeat=b - a):
            y = np.array(labels)
            weight = np.exp((y * evidence[a:b]).sum() + bond * (y[1:] == y[:-1]).sum())
            total += weight
            good += weight * y
        odds = forward[a:b] + backward[a:b] - evidence[a:b]
        assert np.allclose(1 / (1 + np.exp(-odds)), good / total)


def test_held_out_documents_are_told_apart(spark):
    field = lines.fit(frame(spark, documents(400, 1), SCHEMA))
    rows = documents(150, 2)
    found = {r["doc_id"]: r["score"] for r in lines.score(frame(spark, rows, SCHEMA), field).collect()}
    right = [(found[i] >= lines.THRESHOLD) == bool(good) for i, _, good in rows]
    assert np.mean(right) > 0.97
    left = lines.drop_bad(frame(spark, rows, SCHEMA), field)
    assert {r["doc_id"] for r in left.collect()} == {i for i, s in found.items() if s >= lines.THRESHOLD}
    odd = lines.score(frame(spark, ODD), field).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_empty_tables(spark):
    field = lines.fit(frame(spark, [(1, None, 1), (2, "a", None)], SCHEMA))
    assert {r["score"] for r in lines.score(frame(spark, ODD), field).collect()} == {0.5}
    assert lines.score(frame(spark, []), field).count() == 0
    one_label = lines.fit(frame(spark, [(1, "some text here.", 1), (2, "", 1)], SCHEMA))
    assert all(r["score"] > 0.5 for r in lines.score(frame(spark, ODD), one_label).collect())


def test_features_do_not_cross_texts():
    first_alone = lines.line_features(np.frombuffer(b"one two\nthree", np.uint8), np.array([0, 13]))[0]
    both = lines.line_features(np.frombuffer(b"one two\nthreeLOUD LOUD\n", np.uint8), np.array([0, 13, 23]))[0]
    assert np.allclose(first_alone, both[:2])
    assert np.isclose(both[2][4], 0.5)
