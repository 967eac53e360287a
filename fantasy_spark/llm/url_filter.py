"""Allow or block web addresses by rules and by learned path templates.

Rules of the form ``host/path`` decide the pages they fit.  Those pages are the
labelled ones from which the rest is judged:

1. Each path is cut into segments, and digits become wildcards.
2. Per host, the segments form a tree that is generalised level by level.  Branches
   with little support among their siblings are variable.  They are pooled with those
   that are labelled alike: ``*`` if their labelled pages are allowed, ``!`` if blocked,
   ``~`` if some are either, ``?`` if none is labelled.  Other labelled branches whose
   shares of blocked pages differ by no more than chance are merged into one, such as
   ``{es|fr}``.  A branch is followed until its pages are all allowed, all blocked or all
   unlabelled, or its paths end; how deep that is depends on the pages alone.
3. A template is rejected when its labelled pages are blocked almost without
   exception.  Their share counts one blocked and one allowed page on top, so a
   template with no or hardly any labelled pages stays allowed.

Everything is a built-in Spark function.  Pages are counted per host and path before
any join, so a host with very many pages brings few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fantasy_spark.plans.storage import shared_dir

ALLOW, BLOCK = "allow", "block"
#: Pages and share of its siblings' pages that a segment needs to stand for itself.
LEAST_PAGES = 10
LEAST_SHARE = 0.02
#: Standard errors by which the blocked shares of two branches must differ.
DIFFERENCE = 3.0
#: Smoothed share of blocked pages from which a template is rejected.
REJECTED_SHARE = 0.75

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with ASCII letters in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or null.

    A rule is a host, a slash and the rest of a path prefix.  It fits its host and all
    subdomains.  Of equally long rules, the first in alphabetical order wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        own = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits.append(F.when(own & F.col("path").startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _segments() -> Column:
    """The path's segments with digits as wildcards."""
    return F.split(F.regexp_replace(F.expr("substr(path, 2)"), "[0-9]+", "*"), "/")


def _merged_branches(branches: DataFrame) -> DataFrame:
    """(host, template, segment, merged): one name for siblings with like shares of blocked pages.

    Siblings are ordered by their share, and a new group starts where two neighbours
    differ significantly.  Each has a least share of the pages, so they are few.
    """
    siblings = Window.partitionBy("host", "template").orderBy("share", "segment")
    labelled, blocked = F.lag("labelled").over(siblings), F.lag("blocked").over(siblings)
    both = (F.col("blocked") + blocked) / (F.col("labelled") + labelled)
    error = F.sqrt(both * (1 - both) * (1 / F.col("labelled") + 1 / labelled))
    differs = F.coalesce((F.col("share") - blocked / labelled > DIFFERENCE * error).cast("int"), F.lit(0))
    grouped = (
        branches.withColumn("share", F.col("blocked") / F.col("labelled"))
        .withColumn("differs", differs)
        .withColumn("group", F.sum("differs").over(siblings))
        .groupBy("host", "template", "group")
        .agg(F.sort_array(F.collect_list("segment")).alias("names"))
    )
    name = F.when(F.size("names") > 1, F.concat(F.lit("{"), F.array_join("names", "|"), F.lit("}"))).otherwise(F.col("names")[0])
    return grouped.select("host", "template", F.explode("names").alias("segment"), name.alias("merged"))


def _mark_open(tree: DataFrame, level: int) -> DataFrame:
    """``tree`` with ``open``: whether the pages of a row's template differ in their labels and have segments from ``level`` on."""
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    templates = tree.groupBy("host", "template").agg(*sums, F.max(F.size("segments")).alias("depth"))
    alike = F.expr("labelled = 0 or blocked = pages or (labelled = pages and blocked = 0)")
    templates = templates.select("host", "template", (~alike & (F.col("depth") > level)).alias("open"))
    return tree.drop("open").join(templates, ["host", "template"]).withColumn("level", F.lit(level)).checkpoint()


def _next_level(tree: DataFrame, level: int) -> DataFrame:
    """``tree`` with the templates one segment longer."""
    tree = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    branches = tree.groupBy("host", "template", "segment").agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")))
    family = branches.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
    rare = (F.col("pages") < LEAST_PAGES) | (F.col("pages") < LEAST_SHARE * F.col("all_pages"))
    known = branches.join(family, ["host", "template"]).withColumn("rare", rare)
    merged = _merged_branches(known.filter("not rare and labelled > 0 and segment <> ''"))
    pool = F.expr("case when labelled = 0 then '?' when blocked = 0 then '*' when blocked = labelled then '!' else '~' end")
    step = F.when(F.col("segment") == "", "").when(F.col("rare"), pool).otherwise(F.coalesce("merged", "segment"))
    steps = known.join(merged, ["host", "template", "segment"], "left").select("host", "template", "segment", step.alias("step"))
    longer = tree.join(steps, ["host", "template", "segment"]).withColumn("template", F.concat("template", F.lit("/"), "step"))
    return longer.drop("segment", "step")


def path_templates(pages: DataFrame) -> DataFrame:
    """(host, segments, template, labelled, blocked) for ``pages(host, path, verdict)``.

    ``labelled`` and ``blocked`` count the pages of the whole template with a
    non-null verdict and with that of a blocked page.
    """
    shared_dir(pages.sparkSession)
    label = (F.count("verdict").alias("labelled"), F.count(F.when(F.col("verdict") == BLOCK, 1)).alias("blocked"))
    tree = pages.withColumn("segments", _segments()).groupBy("host", "segments").agg(F.count("*").alias("pages"), *label)
    tree = _mark_open(tree.withColumn("template", F.lit("")), 0)
    finished, level = tree.filter("not open"), 0
    while not (tree := tree.filter("open")).isEmpty():
        tree = _mark_open(_next_level(tree, level), level + 1)
        finished, level = finished.unionByName(tree.filter("not open")), level + 1
    rest = F.when(F.size("segments") > F.col("level"), "/*").otherwise("")
    tree = finished.withColumn("template", F.concat("template", rest)).checkpoint()
    totals = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    return tree.select("host", "segments", "template").join(totals, ["host", "template"])


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for every row of ``pages(page_id, url)``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, else that
    of the page's template.  A null url, or one without ``://``, has an empty host and
    path.
    """
    url = F.col("url")
    parts = pages.select("page_id", host(url).alias("host"), path(url).alias("path")).withColumn("rule", matching_rule(rules))
    given = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    parts = parts.withColumn("verdict", given)
    templates = path_templates(parts)
    purity = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    judged = templates.select("host", "segments", "template", F.when(purity >= REJECTED_SHARE, BLOCK).otherwise(ALLOW).alias("learned"))
    return (
        parts.withColumn("segments", _segments())
        .join(judged, ["host", "segments"], "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "learned", F.lit(ALLOW)).alias("verdict"), "template")
    )
