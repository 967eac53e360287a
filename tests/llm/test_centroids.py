"""Centroid clustering against a plain version that measures every distance anew."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from fantasy_spark.llm.centroids import cluster_vectors, moved

SCHEMA = "vec_id long, embedding array<double>, cluster string, products int"


def plain(rows: list[tuple], k: int, rounds: int) -> tuple[dict[int, tuple], list[list[int]]]:
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    means = [kept[i] for i in order[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        of = {i: nearest(v)[1] for i, v in kept.items()}
        groups = [[kept[i] for i in kept if of[i] == c] for c in range(len(means))]
        means = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else m for g, m in zip(groups, means, strict=True)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, means


def cluster(spark, rows: list[tuple], k: int = 5, rounds: int = 3):
    wide = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return cluster_vectors(wide, 3, k, rounds)


def test_equals_a_plain_version(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=3) + i % 4).tolist()) for i in range(200)]
    rows += [(200 + i, [0.5, -0.25, 1.0]) for i in range(50)]
    found, means = cluster(spark, rows)
    expected, centroids = plain(rows, 5, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert means.tolist() == centroids


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.1, 0.2, 0.3]), (2, None), (3, []), (4, [1.0, None, 2.0]), (5, [1.0, math.nan, 2.0]), (6, [1.0, math.inf, 2.0]), (7, [1.0] * 4), (8, [-5.0, 1e300, 0.0])]
    found, means = cluster(spark, rows)
    assert {r["vec_id"] for r in found.collect()} == {1, 8} and len(means) == 2


def test_repeated_rows_and_null_ids_stay(spark):
    found, means = cluster(spark, [(1, [0.1, 0.2, 0.3])] * 3 + [(None, [2.0, 2.0, 2.0])], k=2)
    assert found.count() == 4 and len(means) == 2


def test_an_empty_table_has_no_clusters(spark):
    found, means = cluster(spark, [])
    assert found.count() == 0 and len(means) == 0


def test_products_follow_moved_centroids():
    draw = np.random.default_rng(6)
    vectors, before, change = draw.integers(-9, 9, (20, 6)), draw.integers(-9, 9, (4, 6)), draw.integers(-1, 2, (4, 6))
    change[2] = 0
    assert (moved(vectors @ before.T, vectors, change) == vectors @ (before + change).T).all()
