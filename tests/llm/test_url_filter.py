"""Rules, hosts and learned templates on made-up addresses."""

from __future__ import annotations

from fantasy_spark.llm import url_filter
from tests.llm.helpers import frame

RULES = {"com/": "allow", "shop.com/": "block", "org/bad/": "block", "org/": "allow", "shop.com/ok": "allow", "edu/bad/": "block"}
SCHEMA = "page_id long, url string, host string, template string, blocked int"


def judged(spark, urls: list[str | None]) -> dict[int, tuple]:
    rows = url_filter.judge(frame(spark, list(enumerate(urls)), SCHEMA), RULES).collect()
    assert len(rows) == len(urls)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}


def test_the_longest_rule_that_fits_wins(spark):
    found = judged(
        spark,
        ["http://A.Shop.COM/x?y=/z", "https://shop.com/ok/1#t", "http://myshop.com/", "http://com", "x.com/y", None, "",
         "a://É.org/bad/?q", "a://b://c.org/bad/", "http://org/bad", "http://shop.com?x"],
    )
    assert found[0] == ("a.shop.com", "/x", "shop.com/", "block")
    assert found[1] == ("shop.com", "/ok/1", "shop.com/ok", "allow")
    assert found[2] == ("myshop.com", "/", "com/", "allow")
    assert found[3] == ("com", "", None, "allow")
    assert found[4] == found[5] == found[6] == ("", "", None, "allow")
    assert found[7] == ("É.org", "/bad/", "org/bad/", "block")
    assert found[8] == ("b:", "//c.org/bad/", None, "allow")
    assert found[9] == ("org", "/bad", "org/", "allow")
    assert found[10] == ("shop.com", "", None, "allow")


def test_templates_of_blocked_pages_are_rejected(spark):
    """Only some pages of a section are labelled; the rest of the section follows them."""
    rows = [("h.x", f"/bad/{k}", "block" if k % 3 else None) for k in range(30)]
    rows += [("h.x", f"/good/{k}", "allow" if k % 3 else None) for k in range(30)]
    rows += [("h.x", f"/new/{k}", None) for k in range(30)]
    rows += [("h.x", f"/{name}{k}/1", "allow") for k in range(3) for name in ("tom", "ann", "eve")]
    pages = frame(spark, rows, "host string, path string, verdict string, segment string, pages int")
    found = {(r["template"].strip("/"), r["labelled"], r["blocked"]) for r in url_filter.path_templates(pages.select("host", "path", "verdict")).collect()}
    assert ("bad/*", 20, 20) in found and ("good/*", 20, 0) in found and ("new/*", 0, 0) in found and ("*/*", 9, 0) in found


def test_small_sections_without_labels_do_not_follow_blocked_ones(spark):
    found = judged(spark, [f"http://a.edu/{part}/{k}" for part in ("bad", "bad", "fine") for k in range(4)])
    assert [found[k][3] for k in range(12)] == ["block"] * 8 + ["allow"] * 4


def test_sections_with_the_same_labels_merge(spark):
    rows = [("h.x", f"/{part}/{k}", "block") for part in ("es", "fr") for k in range(30)]
    rows += [("h.x", f"/en/{k}", "allow") for k in range(60)]
    pages = frame(spark, rows, "host string, path string, verdict string")
    templates = {r["template"].strip("/") for r in url_filter.path_templates(pages).collect()}
    assert templates == {"{es|fr}/*", "en/*"}


def test_small_sections_follow_only_those_labelled_alike(spark):
    """Each section has a few pages, one of them without a label."""
    rows = [("h.x", f"/{name}/{k}", verdict if k else None) for name, verdict in zip("abcdefgh", ["block", "allow"] * 4, strict=True) for k in range(4)]
    pages = frame(spark, rows, "host string, path string, verdict string")
    found = {(r["template"].strip("/"), r["labelled"], r["blocked"]) for r in url_filter.path_templates(pages).collect()}
    assert found == {("!/*", 12, 12), ("*/*", 12, 0)}


def test_sections_differ_at_any_depth(spark):
    deep = "/".join("abcdefgh")
    rows = [("h.x", f"/{deep}/{part}/{k}", verdict if k % 2 else None) for part, verdict in (("x", "block"), ("y", "allow")) for k in range(40)]
    pages = frame(spark, rows, "host string, path string, verdict string")
    found = {(r["template"].strip("/"), r["labelled"], r["blocked"]) for r in url_filter.path_templates(pages).collect()}
    assert found == {(f"{deep}/x/*", 20, 20), (f"{deep}/y/*", 20, 0)}


def test_empty_tables(spark):
    assert judged(spark, []) == {}
