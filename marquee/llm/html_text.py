"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. A small linear classifier prices each block as
content and as boilerplate: these costs are the capacities of its edges to the two
terminals. Neighbouring blocks, and successive blocks in the same container, are
joined by edges that cost more the closer they lie in the document tree. The
minimum cut is the cheapest labelling of the whole page: a short paragraph inside
an article stays with it, and a long advert inside a sidebar goes.

Every page gives one row, repeated ones included. A null page has an empty text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ROW, packed_row, read_table, unpacked

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S
)
HINTS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is never text of the page.
DROPPED = {"script", "style", "noscript", "template", "iframe", "svg", "head", "textarea", "select", "button", "object"}
#: Elements read up to their end tag, whatever stands between.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "ins", "del",
}
#: What an element's name says for (+) or against (-) being content.
ELEMENT_WEIGHT = {
    "article": 6.0, "main": 4.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "header": -3.0, "form": -9.0, "menu": -9.0,
    "dialog": -9.0,
}
#: Words of class, id and role that mark boilerplate or content.
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "reply", "replies", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget", "search", "login", "signup", "masthead", "contentinfo", "complementary",
}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story", "body", "text"}
BOILERPLATE_WEIGHT, CONTENT_WEIGHT = -9.0, 2.0
#: Words that make a class name tell of a page's state instead: has-sidebar, menu-open.
STATE_WORDS = {
    "has", "no", "is", "with", "without", "not", "open", "closed", "enabled", "disabled", "accepted", "hidden", "visible",
    "active", "loaded", "ready",
}


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    text: str
    linked: int  # characters inside links
    element: str  # the block-level element that holds it
    prior: float  # what the elements around it say
    path: tuple[int, ...]  # numbers of the block-level elements around it


def element_weight(name: str, attributes: str) -> float:
    """What an element says about its text. Names on html and body tell of the whole page,
    not of its parts, so they count for nothing."""
    names = " ".join("".join(m) for m in HINTS.findall(attributes)).lower().split() if name not in ("html", "body") else []
    parts = (set(re.split(r"[^a-z]+", n)) for n in names)
    words = {w for p in parts if not p & STATE_WORDS for w in p}
    weight = ELEMENT_WEIGHT.get(name, 0.0)
    if words & BOILERPLATE_WORDS:
        weight += BOILERPLATE_WEIGHT
    elif words & CONTENT_WORDS:
        weight += CONTENT_WEIGHT
    return weight


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order; broken or cut markup is read as
    browsers read it, without an error."""
    found: list[Block] = []
    stack: list[tuple[str, float, int]] = []  # element, prior, number
    parts: list[str] = []
    linked = links = number = 0
    dropped = 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            holders = [e for e in stack if e[0] not in INLINE]
            found.append(Block(text, linked, holders[-1][0] if holders else "", sum(e[1] for e in stack), tuple(e[2] for e in holders)))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not dropped:
            parts.append(text)
            linked += len(text) if links else 0

    at = 0
    while match := MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        end, name, attributes = match[1], (match[2] or "").lower(), match[3]
        if not name:
            continue
        if name not in INLINE:
            if name == "br":
                add(" ")
                continue
            close()
        if end:
            if any(e[0] == name for e in stack):
                while stack:
                    gone = stack.pop()[0]
                    links -= gone == "a"
                    dropped -= gone in DROPPED
                    if gone == name:
                        break
        elif name in RAW:
            tail = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if name not in DROPPED and not dropped:
                add(page[at : tail.start() if tail else len(page)])
            at = tail.end() if tail else len(page)
        elif name not in VOID and not attributes.endswith("/"):
            if name in ("p", "li") and stack:  # these end where the next one begins
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        links = sum(e[0] == "a" for e in stack)
                        dropped = sum(e[0] in DROPPED for e in stack)
                        break
                    if stack[depth][0] not in INLINE:
                        break
            number += 1
            stack.append((name, element_weight(name, attributes), number))
            links += name == "a"
            dropped += name in DROPPED
    add(page[at:])
    close()
    return found


def content_score(block: Block) -> float:
    """Above 0: cheaper as content."""
    size = len(block.text)
    score = block.prior - 0.5 + min(size, 400) / 200 - 4 * min(1.0, block.linked / size)
    if block.element in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        score += 1.0
    return score


def closeness(one: Block, other: Block) -> float:
    """What it costs to label two blocks differently: less the more tree edges lie
    between them."""
    shared = sum(1 for _ in _common(one.path, other.path))
    return 1.0 / (1 + len(one.path) + len(other.path) - 2 * shared)


def _common(one: tuple[int, ...], other: tuple[int, ...]) -> Iterator[int]:
    for a, b in zip(one, other, strict=False):
        if a != b:
            return
        yield a


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays on the side of content in a minimum cut.

    A node with a positive score is fed by the content terminal, one with a negative
    score drains to the other; maximum flow by shortest augmenting paths.
    """
    rest: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        rest[a][b] = rest[a].get(b, 0.0) + capacity
        rest[b][a] = rest[b].get(a, 0.0) + capacity
    # A node whose own score outweighs all its edges keeps its side in every minimum cut.
    # Its edges then only add to its neighbours' scores, which may settle those too.
    scores, settled = list(scores), [False] * len(scores)
    waiting = list(range(len(scores)))
    while waiting:
        node = waiting.pop()
        if not settled[node] and abs(scores[node]) > sum(rest[node].values()):
            settled[node] = True
            for near, capacity in rest[node].items():
                scores[near] += capacity if scores[node] > 0 else -capacity
                del rest[near][node]
                waiting.append(near)
            rest[node] = {}
    supply = [0.0 if done else max(s, 0.0) for s, done in zip(scores, settled, strict=True)]
    demand = [0.0 if done else max(-s, 0.0) for s, done in zip(scores, settled, strict=True)]
    while True:
        came: dict[int, int] = {i: -1 for i, s in enumerate(supply) if s > 1e-9}
        queue = deque(came)
        goal = -1
        while queue:
            node = queue.popleft()
            if demand[node] > 1e-9:
                goal = node
                break
            for near, capacity in rest[node].items():
                if capacity > 1e-9 and near not in came:
                    came[near] = node
                    queue.append(near)
        if goal < 0:
            return [scores[i] > 0 if settled[i] else i in came for i in range(len(scores))]
        path = [goal]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        flow = min(supply[path[-1]], demand[goal], *(rest[a][b] for a, b in steps))
        supply[path[-1]] -= flow
        demand[goal] -= flow
        for a, b in steps:
            rest[a][b] -= flow
            rest[b][a] += flow


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by single spaces."""
    found = blocks(page or "")
    edges = [(i, i + 1, closeness(found[i], found[i + 1])) for i in range(len(found) - 1)]
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(found):
        container = block.path[:-1]
        if (before := last.get(container, i)) < i - 1:
            edges.append((before, i, closeness(found[before], block)))
        last[container] = i
    content = minimum_cut([content_score(b) for b in found], edges)
    return " ".join(b.text for b, keep in zip(found, content, strict=True) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` but html, with text; empty where a page has none."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column("html")], pa.string())
            yield pa.record_batch([batch.column(ROW), texts], names=[ROW, "text"])

    packed = pages.select(packed_row(pages.drop("html")), F.col("html").cast("string").alias("html"))
    return unpacked(packed.mapInArrow(extract, packed.select(ROW, F.lit("").alias("text")).schema), text=F.col("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
