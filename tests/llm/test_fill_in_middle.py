"""Texts cut between lines: the skip list, the cuts and the way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from fantasy_spark.llm.fill_in_middle import fill_in_middle, line_lengths, restored
from fantasy_spark.llm.skip_list import SkipList
from tests.llm.helpers import ODD, frame


def test_skip_list_finds_where_every_unit_begins():
    draw = np.random.default_rng(7)
    for n in (0, 1, 4, 5, 33, 2000):
        lengths = draw.integers(0, 50, n)
        units = SkipList(lengths)
        assert [units.point(rank) for rank in range(n + 1)] == [0, *np.cumsum(lengths).tolist()]
    assert len(units.lanes) > 3


def plain(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["\n", "\n\n\n", "a\nb", "a\nb\n", "é\n東京 🙂\r\nx y\n\nend", "one <P> mark\nand more", "<M>", "<S\n<P\n>", "line\n" * 50_000]


def test_equals_a_plain_version_and_leads_back(spark):
    rows = [*ODD, *((20 + i, text) for i, text in enumerate(TEXTS * 4))]
    found = fill_in_middle(frame(spark, rows)).withColumn("back", restored("output", "form")).collect()
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["back"]) for r in found]
    assert sorted(got, key=repr) == sorted(((i, *plain(i, t), t or "") for i, t in rows), key=repr)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_shares_of_forms(spark):
    rows = frame(spark, [(i, f"a {i}\nb\n") for i in range(400)])
    shares = fill_in_middle(rows, rearranged=30, suffix_first=100).groupBy("form").count().collect()
    count = {r["form"]: r["count"] for r in shares}
    assert set(count) == {"plain", "spm"} and 80 < count["spm"] < 160
    assert fill_in_middle(frame(spark, [])).count() == 0


def test_lines_end_at_line_feeds_only():
    assert line_lengths("a\r\x0b b\nc").tolist() == [6, 1] and line_lengths("").tolist() == []
