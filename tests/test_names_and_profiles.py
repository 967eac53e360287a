"""Misspelt names and similar players, against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np

from fantasy_spark.operators import similar_players as similar
from fantasy_spark.operators.name_repairs import near_names, owner_name_repairs
from fantasy_spark.sources.schemas import DRAFT_PICKS, ROSTERS, SEASON_FEED


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    names = {"".join(draw.choices("ABÉ東", k=draw.randint(0, 7))) for _ in range(150)}
    known = {"".join(draw.choices("ABÉ東", k=draw.randint(0, 7))) for _ in range(60)}
    for most in (0, 1, 2, 3):
        expected = set()
        for name in names:
            near = min(edits(name, k) for k in known)
            expected |= {(name, k, near) for k in known if near <= most and edits(name, k) == near}
        frames = [spark.createDataFrame([(n,) for n in sorted(side)], "name string") for side in (names, known)]
        assert set(map(tuple, near_names(*frames, most).collect())) == expected


def season(*rows: tuple) -> list[tuple]:
    return [(pid, name, "tank", "ALP", 1, 600.0, *rates) for pid, name, rates in rows]


def test_lines_keep_their_spelling(spark):
    flat = (1.0,) * 6
    feed = spark.createDataFrame(season((1, "Ötzi", flat), (2, "pipa", flat), (3, "PIPO", flat)), SEASON_FEED)
    draft = spark.createDataFrame([("PIPA ", "Ram"), ("PIPA", "Ram"), ("PIP", "Ram"), ("PIP", "Ram"), ("QQQQQQ", "Ram")], DRAFT_PICKS)
    rosters = spark.createDataFrame([("otzi", "Fox"), ("pipa", "Fox")], ROSTERS)
    assert sorted(map(tuple, owner_name_repairs(draft, rosters, feed).collect())) == [
        ("draft", "PIP", "Ram", "PIPA", 1),
        ("draft", "PIP", "Ram", "PIPO", 1),
        ("draft", "PIPA ", "Ram", "PIPA", 0),
        ("rosters", "otzi", "Fox", "ÖTZI", 1),
    ]


def all_pairs(rates: np.ndarray, k: int) -> set[tuple]:
    deviation = rates.std(0)
    z = (rates - rates.mean(0))[:, deviation > 0] / deviation[deviation > 0]
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    found = set()
    for i, row in enumerate((z @ z.T).round(9)):
        others = [(s, j) for j, s in enumerate(row) if j != i]
        for s, j in others:
            rank = 1 + sum(t > s for t, _ in others)
            if rank <= k:
                found.add((i, j, rank))
    return found


def test_similar_players_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rates = draw.normal(size=(300, 6)) + 3 * draw.integers(0, 3, (300, 1))
    rates[40:60] = rates[40]  # ties at the cut
    rates[:, 2] = 5.0  # a rate that tells nothing apart
    rows = season(*((i, f"p{i}", r.tolist()) for i, r in enumerate(rates)))
    rows += [(900, "idle", None, "ALP", 1, 0.0, *rates[0].tolist()), (901, "new", None, "ALP", 1, 5.0, *[None] * 6)]
    feed = spark.createDataFrame(rows, SEASON_FEED)
    monkeypatch.setattr(similar, "BLOCK", 16)
    found = similar.similar_players(feed, 4).collect()
    assert {(r.playerId, r.other_id, r["rank"]) for r in found} == all_pairs(rates, 4)
    assert similar.similar_players(feed.limit(0)).isEmpty()
