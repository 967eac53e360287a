"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from fantasy_spark.llm import near_duplicates as near
from fantasy_spark.llm import super_minhash as sketch
from fantasy_spark.llm.components import components
from tests.llm.helpers import ODD, frame


def plain_groups(docs: list[tuple], size: int) -> list[tuple]:
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set())
    root = list(range(len(docs)))

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(docs)), 2):
        common = len(sets[a] & sets[b])
        if common and None not in (docs[a][0], docs[b][0]) and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            root[top(a)] = top(b)
    smallest: dict[int, int] = {}
    for k, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            smallest[top(k)] = min(smallest.get(top(k), doc_id), doc_id)
    return sorted((i or 0, len(s), smallest.get(top(k), 0) if i is not None else 0) for k, ((i, _), s) in enumerate(zip(docs, sets, strict=True)))


def edited_copies(seed: int) -> list[tuple]:
    """Made-up texts, each with copies in which some words are changed."""
    draw = random.Random(seed)
    docs = []
    for _ in range(12):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(3, 90))]
        for _ in range(draw.randint(1, 9)):
            copy = [f"w{draw.randint(0, 400)}" if draw.random() < 0.04 else w for w in base]
            docs.append((draw.randint(0, 1 << 40), " ".join(copy)))
    return docs


def test_groups_are_those_of_all_pairs(spark, monkeypatch):
    docs = edited_copies(3) + ODD
    expected = plain_groups(docs, 2)
    for block in (1500, 3):
        monkeypatch.setattr(near, "BLOCK_NODES", block)
        rows = near.find_groups(frame(spark, docs), 2).collect()
        assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in rows) == expected
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_one_row_of_each_group_stays(spark):
    docs = frame(spark, ODD + [(9, "alpha beta gamma delta epsilon zeta"), (0, "other words stand here now and then")])
    left = near.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in left.collect()) == [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert near.drop_near_duplicates(frame(spark, [])).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rows = [(1, "some words about rivers and lakes"), (1, "quite another text about high mountains"), (1, "some words about rivers and lakes"), (2, "some words about rivers and lakes")]
    docs = frame(spark, rows).withColumn("copies", F.lit(1)).withColumn("moved_id", F.lit(1)).withColumn("group_key", F.lit(1))
    left = near.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted((r["doc_id"], r["text"]) for r in left.collect()) == sorted(rows[:2])


def near_copies(n: int) -> list[tuple]:
    """Made-up copies of one text that differ by a word or two, and texts that share half of it."""
    draw = random.Random(n)
    base = [f"w{k}" for k in range(60)]
    copies = [(k, " ".join(f"x{k}" if draw.random() < 0.02 else w for w in base)) for k in range(n)]
    return copies + [(n + k, " ".join([*base[:40], *(f"y{k % 5} z{j}" for j in range(12))])) for k in range(n // 10)]


def test_links_grow_in_proportion_to_a_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_NODES", 20)
    links = []
    monkeypatch.setattr(near, "components", lambda found: links.append(found.count()) or components(found))
    totals = []
    for n in (100, 400):
        links.clear()
        docs = near_copies(n)
        rows = near.find_groups(frame(spark, docs), 2).collect()
        assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows) == plain_groups(docs, 2)
        totals.append(sum(links))
    assert totals[1] < 6 * totals[0] and totals[1] < 4 * 440


def test_a_short_text_alone_in_its_table(spark):
    (row,) = near.find_groups(frame(spark, [(7, "only three words")])).collect()
    assert (row["n_shingles"], row["component_id"], row["kept"]) == (1, 7, True)


def test_signatures_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(1)
    for shared, own in ((80, 10), (300, 300), (5, 5)):
        shares = []
        for _ in range(60):
            every = draw.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64)
            a, b = np.sort(every[: shared + own]), np.sort(np.concatenate([every[:shared], every[shared + own :]]))
            found = sketch.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            shares.append((found[0] == found[1]).mean())
        expected = shared / (shared + 2 * own)
        assert abs(np.mean(shares) - expected) < 0.02
        assert np.std(shares) < 1.1 * (expected * (1 - expected) / sketch.SLOTS) ** 0.5 + 0.005


def test_each_shingle_ranks_every_slot_once():
    shingles = np.arange(1, 50, dtype=np.uint64) * np.uint64(0x123456789ABCDEF)
    turns = np.array([sketch._slot(shingles, t) for t in range(sketch.SLOTS)])
    assert (np.sort(turns, axis=0) == np.arange(sketch.SLOTS)[:, None]).all()


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(500, 500)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    expected = {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 500: 500}
    assert {r["node"]: r["root"] for r in found.collect()} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
