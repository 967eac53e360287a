"""Benchmark passages against a plain search over all windows."""

from __future__ import annotations

import random
import re

from fantasy_spark.llm import contamination
from fantasy_spark.plans.storage import run_dir
from tests.llm.helpers import ODD, frame

ITEMS = "item_id long, text string"


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    found = []
    for doc_id, text in docs:
        own, hit, named = plain_words(text), set(), set()
        for item, passage in items:
            other = plain_words(passage)
            n = min(size, len(other))
            if not n or item is None:
                continue
            for k in range(len(other) - n + 1):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == other[k : k + n]:
                        hit.update(range(at, at + n))
                        named.add(item)
        found.append((doc_id or 0, len(own), len(hit), sorted(named)))
    return sorted(found)


def search(spark, docs: list[tuple], items: list[tuple], size: int, **more) -> list:
    index = contamination.build_index(frame(spark, docs), run_dir(spark, "postings-test"))
    return contamination.find_passages(index, frame(spark, items, ITEMS), size, **more).collect()


def test_matches_are_those_of_a_plain_search(spark):
    draw = random.Random(5)
    docs = [(k, " ".join(draw.choices("abcd", k=draw.randint(0, 40)))) for k in range(60)] + ODD[:6]
    items = [(k, " ".join(draw.choices("abcd", k=draw.randint(0, 9)))) for k in range(12)]
    items += [(3, items[3][1]), (None, "a b"), (50, None), (51, "..."), (52, "Word")]
    for more in ({}, {"block_chars": 30}):
        rows = search(spark, docs, items, 5, **more)
        assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], sorted(r["items"])) for r in rows) == plain_search(docs, items, 5)


def test_near_matches_allow_words_to_move(spark):
    docs = [(1, "one two three four five"), (2, "one two so three four five"), (3, "one two and then so on three four five")]
    rows = {r["doc_id"]: r for r in search(spark, docs, [(9, "one two three four five")], 5, slop=1)}
    assert [(rows[i]["n_hit"], rows[i]["items"], rows[i]["near_items"]) for i in (1, 2, 3)] == [(5, [9], [9]), (0, [], [9]), (0, [], [])]


def test_odd_rows_and_empty_tables(spark):
    rows = search(spark, ODD, [(1, "many words long text"), (2, "x" * 300_000)], 10)
    assert len(rows) == len(ODD)
    assert {r["doc_id"]: r["n_hit"] for r in rows if r["n_hit"]} == {6: 1, 7: 79_996}
    assert search(spark, [], [(1, "a")], 10) == []
    assert all(r["n_hit"] == 0 for r in search(spark, ODD, [], 10))


def test_contaminated_documents_are_dropped_with_all_columns_kept(spark):
    docs = frame(spark, ODD)
    left = contamination.drop_contaminated(docs, frame(spark, [(1, "beta gamma delta")], ITEMS), run_dir(spark, "postings-test"))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 2, 3, 4, 5, 6, 7, 8]


def test_near_matches_stay_inside_a_document(spark):
    rows = [(1, "five six"), (2, "one two three four y"), (3, "five six")]
    index = contamination.build_index(frame(spark, rows).coalesce(1).sortWithinPartitions("doc_id"), run_dir(spark, "postings-test"))
    found = contamination.find_passages(index, frame(spark, [(9, "one two three four five")], ITEMS), 5).collect()
    assert len(found) == 3 and all(r["near_items"] == [] for r in found)
