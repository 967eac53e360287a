"""The classifier chain on made-up documents; the abusive words are invented."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fantasy_spark.llm import toxicity
from tests.llm.helpers import ODD, frame

SCHEMA = "doc_id long, text string, insult long, threat long, fold long, term long"


def documents(n: int, seed: int) -> list[tuple]:
    """Made-up chatter; insults hold 'blorp', and threats are insults that hold 'zonk' or 'krag'."""
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.randint(5, 60))]
        insult = draw.random() < 0.3
        threat = insult and draw.random() < 0.5
        words += ["Blorp"] * insult + [draw.choice(["zonk", "krag"])] * threat
        draw.shuffle(words)
        rows.append((k, " ".join(words), int(insult), int(threat)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    return toxicity.fit(frame(spark, documents(600, 1), SCHEMA), ("insult", "threat"))


def test_held_out_documents_get_their_categories(spark, chain):
    rows = documents(200, 2)
    found = {r["doc_id"]: r["chances"] for r in toxicity.score(frame(spark, rows, SCHEMA), chain).collect()}
    assert all([c >= 0.5 for c in found[i]] == [insult == 1, threat == 1] for i, _, insult, threat in rows)


def test_later_models_see_earlier_chances(chain):
    assert [len(w) for w in chain.weights] == [len(chain.terms) + 1, len(chain.terms) + 2]


def test_earlier_chances_come_from_models_that_did_not_see_the_row():
    draw = np.random.default_rng(0)
    noise = (draw.random((60, 50)) < 0.5).astype(float)
    labels = draw.integers(0, 2, (60, 1))
    weights = toxicity.fit_chain(noise, np.column_stack([labels, labels]), np.arange(60) % 5)
    # The first model knows its own rows by heart; out of fold it cannot, so the second does not rely on it.
    assert weights[1][-2] < 1


def test_a_model_without_a_fold_does_not_use_words_found_by_it(spark):
    # Made-up rows: 'blorp' marks insults everywhere, 'zonk' only those of fold 3.
    rows = [(k % 5, f"w{k} " + ("blorp " + "zonk" * (k % 5 == 3) if k % 2 else "calm"), k % 2) for k in range(200)]
    sample = spark.createDataFrame(rows, "fold long, text string, insult long")
    chosen = toxicity.telling_words(sample, ("insult",))
    assert {fold: len(words) for fold, words in chosen.items()} == {None: 3, 0: 3, 1: 3, 2: 3, 3: 2, 4: 3}
    assert len(set.intersection(*chosen.values())) == 2


def test_common_words_do_not_outvote_telling_ones():
    draw = np.random.default_rng(1)
    labels = (np.arange(400) % 4 == 0).astype(float)
    common = draw.random((400, 60)) < 0.8
    telling = (labels == 1) & (draw.random(400) < 0.9)
    weights = toxicity.fit_words(np.column_stack([telling, common]).astype(float), np.zeros((400, 0)), labels)
    assert weights[0] > 3 * np.abs(weights[1:-1]).max()


def test_toxic_rows_go_and_odd_rows_stay(spark, chain):
    docs = frame(spark, [*ODD, (20, "w1 blorp zonk w2")], "doc_id long, text string, insult long, terms string")
    left = toxicity.drop_toxic(docs, chain)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == sorted(i or 0 for i, _ in ODD)


def test_empty_tables(spark, chain):
    assert toxicity.score(frame(spark, [], SCHEMA), chain).count() == 0
    none = toxicity.fit(frame(spark, [], SCHEMA), ("insult", "threat"))
    assert all(len(r["chances"]) == 2 for r in toxicity.score(frame(spark, ODD), none).collect())
    one_label = toxicity.fit(frame(spark, [(1, "a b", 0, 0), (2, None, 1, 1), (3, "c", None, 0)], SCHEMA), ("insult", "threat"))
    assert all(max(r["chances"]) < 0.1 for r in toxicity.score(frame(spark, ODD), one_label).collect())
