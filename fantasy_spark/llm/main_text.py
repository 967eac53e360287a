"""The main text of web pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks.  A logistic classifier judges each block by
its shape (length, links, sentence ends, capitals); it learns from blocks that stand
inside elements with a clear role, such as ``article`` or ``nav``.  Its log odds and
those of the element's role become the block's links to the two ends of a flow
network.  Neighbouring blocks, and those of one parent element more so, are tied by
edges, so a short or odd block goes with its surroundings.  The minimum cut gives
the labels.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.llm.linear import fit_logistic
from fantasy_spark.llm.min_cut import min_cut_labels

#: Pages that the block classifier is fitted on, and labelled blocks taken from each.
SAMPLE_PAGES = 1000
SAMPLE_BLOCKS = 200
#: Bounds of a block's log odds by its shape.
SHAPE_ODDS = 4.5
NEXT_BLOCK = 0.5
SAME_PARENT = 1.0
#: Log odds of a block by its role.  A block has two neighbours and two others of its parent at
#: most, so furniture is never kept; the other roles can be outweighed.
CONTENT, UNKNOWN, DOUBTFUL, FURNITURE = 1, 0, -1, -2
ROLE_ODDS = {CONTENT: 3.0, UNKNOWN: 0.0, DOUBTFUL: -1.0, FURNITURE: -(SHAPE_ODDS + 2 * (NEXT_BLOCK + SAME_PARENT) + 1)}
#: An element with a furniture word only wraps the content if what stands outside it is this much shorter.
WRAPPER = 10

# A tag that never ends stops at the next one, so a page is read in one pass.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<)|\Z)"
    r"|<[!?/][^<>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that belong to the line of text around them.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "strike strong sub sup time tt u var wbr td th".split()
)
#: Elements that hold one block each; their blocks count as those of the element around them.
_LEAVES = frozenset("p li tr dd dt h1 h2 h3 h4 h5 h6 pre blockquote span".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACED = frozenset("br td th img".split())
_CONTENT = frozenset("article main".split())
_BOILERPLATE = frozenset("nav footer aside form button menu dialog head".split())
#: Words in class, id and role attributes of page furniture.
_FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)


@dataclass
class Place:
    """Where in the page a block stands."""

    furniture: bool = False
    #: The innermost element with a furniture word around it; 0 if there is none.
    mark: int = 0
    #: The same for its content element; -1 outside of content elements.
    content: int = -1


@dataclass
class Block:
    """A run of text between two block elements."""

    text: str
    links: int
    parent: int
    place: Place
    heading: bool
    role: int = UNKNOWN


def _place(name: str, attributes: str, outer: Place, number: int) -> Place:
    """The place inside element ``number``, which stands at ``outer``."""
    if outer.furniture or name in ("html", "body"):
        return outer
    if name in _BOILERPLATE:
        return Place(True)
    names = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())}
    if names & _FURNITURE or (outer.content < 0 and (name == "header" or "header" in names)):
        return Place(False, number, outer.content)
    return Place(False, outer.mark, outer.mark) if name in _CONTENT else outer


def _set_roles(own: list[Block], around: dict[int, int]) -> None:
    """Gives each block its role, once the whole page is known; ``around`` leads from each marked element to the next outer one.

    A furniture word makes an element furniture unless it wraps the page's content: then
    hardly any text stands outside it, or no other content element if it holds one.
    """
    inside: Counter[int] = Counter()
    content: Counter[int] = Counter()
    for b in own:
        if not b.place.furniture:
            inside[b.place.mark] += len(b.text)
            if b.place.content >= 0:
                content[b.place.content] += len(b.text)
    # Elements are numbered from the outside in.
    for mark in sorted(around, reverse=True):
        inside[around[mark]] += inside[mark]
        content[around[mark]] += content[mark]
    furniture = {0: False}
    for mark in sorted(around):
        outside = content[0] - content[mark] if content[mark] else inside[0] - inside[mark]
        furniture[mark] = furniture[around[mark]] or WRAPPER * outside >= inside[mark]
    for b in own:
        if b.place.furniture or furniture[b.place.mark]:
            b.role = FURNITURE
        elif b.place.mark != max(b.place.content, 0):
            b.role = DOUBTFUL
        else:
            b.role = CONTENT if b.place.content >= 0 else UNKNOWN


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, int, Place]] = [("", 0, Place())]
    still_open: Counter[str] = Counter()
    around: dict[int, int] = {}
    runs: list[str] = []
    link_chars, in_link, elements, at = 0, False, 0, 0

    def close() -> None:
        nonlocal link_chars
        text = " ".join("".join(runs).split())
        if text:
            name = next(n for n, _, _ in reversed(stack) if n != "span")
            heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
            found.append(Block(text, min(link_chars, len(text)), stack[-1][1], stack[-1][2], heading))
        runs.clear()
        link_chars = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            run = html.unescape(page[at : token.start()])
            runs.append(run)
            link_chars += len(run) * in_link
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not token[2]
        if name in _SPACED:
            runs.append(" ")
        if name in _INLINE:
            continue
        if name != "span":
            close()
        if token[2]:
            if still_open[name]:
                depth = next(d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name)
                if stack[depth - 1][2] != stack[-1][2]:
                    close()
                still_open.subtract(n for n, _, _ in stack[depth:])
                del stack[depth:]
        elif name not in _EMPTY:
            if name == stack[-1][0] and name in _LEAVES:
                stack.pop()
                still_open[name] -= 1
            elements += 1
            place = _place(name, token[4], stack[-1][2], elements)
            if place.mark == elements:
                around[elements] = stack[-1][2].mark
            if place != stack[-1][2]:
                close()
            parent = elements if name not in _LEAVES or place != stack[-1][2] else stack[-1][1]
            stack.append((name, parent, place))
            still_open[name] += 1
    runs.append(html.unescape(page[at:]))
    close()
    _set_roles(found, around)
    return found


def shape(own: list[Block]) -> np.ndarray:
    """What the classifier sees of each block: nothing of its words or its element's role."""
    rows = [
        (
            np.log1p(len(b.text)) / 6,
            b.links / len(b.text),
            b.text[-1] in ".!?…\"”",
            min(b.text.count(" ") / 40, 1),
            sum(map(b.text.count, ".,;:")) / len(b.text),
            b.heading,
            "©" in b.text or "|" in b.text,
        )
        for b in own
    ]
    return np.array(rows, np.float64).reshape(-1, 7)


def extract(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, in order, joined by empty lines."""
    own = blocks(page or "")
    if not own:
        return ""
    odds = np.clip(shape(own) @ weights[:-1] + weights[-1], -SHAPE_ODDS, SHAPE_ODDS)
    odds += [ROLE_ODDS[b.role] for b in own]
    edges = [(i, i + 1, NEXT_BLOCK) for i in range(len(own) - 1)]
    last: dict[int, int] = {}
    for i, b in enumerate(own):
        if b.parent in last:
            edges.append((last[b.parent], i, SAME_PARENT))
        last[b.parent] = i
    return "\n\n".join(b.text for b, kept in zip(own, min_cut_labels(odds, edges), strict=True) if kept)


def fit(pages: DataFrame, sample: int = SAMPLE_PAGES) -> np.ndarray:
    """Weights of the block classifier, from about ``sample`` pages of ``pages(page_id, html)``.

    Of a page with more than ``SAMPLE_BLOCKS`` labelled blocks, that many are drawn by a hash.
    Blocks inside elements with a clear role are the labelled ones.  Pages without
    any give weights of zero, so only roles and neighbours then decide.
    """
    known = pages.filter("html is not null")
    share = sample / max(known.count(), 1)
    draw = F.pmod(F.xxhash64(F.col("page_id").cast("string"), F.lit("blocks")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column("html").to_pylist():
                own = [b for b in blocks(page) if b.role]
                own.sort(key=lambda b: zlib.crc32(b.text.encode()))
                own = own[:SAMPLE_BLOCKS]
                yield pa.record_batch(
                    {"role": np.array([b.role for b in own], np.int64), "shape": pa.array([s.tobytes() for s in shape(own)], pa.binary())}
                )

    rows = known.filter(draw < share).select("html").mapInArrow(describe, "role long, shape binary").toArrow()
    if not rows.num_rows:
        return np.zeros(8)
    features = np.frombuffer(b"".join(rows["shape"].to_pylist()), np.float64).reshape(rows.num_rows, -1)
    return fit_logistic(features, (rows["role"].to_numpy() > 0).astype(float))


def extract_pages(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """(page_id, url, text) for every row of ``pages(page_id, url, html)``.

    Null or empty html, and a page without content blocks, give an empty text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                texts = [extract(page, weights) for page in part.column("html").to_pylist()]
                yield pa.record_batch(
                    {"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())}
                )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(read, "page_id long, url string, text string")
