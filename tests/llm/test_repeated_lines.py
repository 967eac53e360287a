"""Lines that many documents share, against a plain count."""

from __future__ import annotations

import random
from collections import Counter

from fantasy_spark.llm.repeated_lines import drop_repeated_lines
from tests.llm.helpers import ODD, frame

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows: list[tuple], documents: int, least: int = 1) -> list[tuple]:
    texts = [(i, (t or "").split("\n")) for i, t in rows]
    keys = [[line.strip(SPACE).translate(LOWER) for line in lines] for _, lines in texts]
    found = Counter(key for own in keys for key in set(own))
    gone = {key for key, n in found.items() if n >= documents and len(key) >= least}
    out = []
    for (i, lines), own in zip(texts, keys, strict=True):
        kept = [line for line, key in zip(lines, own, strict=True) if key not in gone]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def found(spark, rows: list[tuple], **options) -> list[tuple]:
    return sorted(map(tuple, drop_repeated_lines(frame(spark, rows), **options).collect()), key=repr)


def test_equals_a_plain_count(spark):
    draw = random.Random(8)
    lines = ["Menu", " menu\t", "MENU\x0b", "Übersicht", "übersicht", "ÜBERSICHT", "", "  ", "a", " menu", "x|y", "été ", "ÉTÉ", "Été"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 12)) + [f"own {i}"] * (i % 3))) for i in range(60)]
    for documents in (2, 10, 30):
        assert found(spark, rows, documents=documents) == plain(rows, documents)
    assert found(spark, rows, documents=5, least_chars=5) == plain(rows, 5, 5)


def test_odd_and_repeated_rows(spark):
    rows = [*ODD, *ODD, (1, "another text\nof id 1"), (90, "w\n" * 50_000 + "end")]
    for documents in (1, 2, 3):
        assert found(spark, rows, documents=documents) == plain(rows, documents)
    assert found(spark, []) == []


def test_a_line_counts_once_per_document(spark):
    rows = [(i, "again\nagain\nagain") for i in range(9)]
    assert all(r[2] == 0 for r in found(spark, rows))
    assert all(r[2:] == (3, "") for r in found(spark, [*rows, (9, "AGAIN ")])[:9])
