"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text, each with the elements around it. A simple
classifier gives each block what it costs to call it content or boilerplate.
Blocks that follow each other or hang from the same element are tied by an
edge: to part them costs something too. The cheapest labelling of all blocks is
a minimum cut of this graph, found as a maximum flow. So a short paragraph
between two long ones stays, and a long notice among links goes.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
UNSEEN = frozenset("head script style noscript template svg annotation annotation-xml iframe object canvas audio video select textarea "
                   "button".split())
#: Elements that stand within a line of text; all others begin and end blocks.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr math semantics mfrac mi mn mo mover mroot mrow mspace
msqrt mstyle msub msubsup msup mtext munder munderover""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same group when they begin.
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}

#: Elements, roles and words of class and id that mark boilerplate.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
ASIDE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments reply replies disqus respond
cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login
share sharing social related recommended widget pagination pager toolbar form hidden""".split())
#: Elements that hold one passage of text. Inside the main text, what they are named counts only if they look like it.
PASSAGE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: How much the look of a named passage speaks for content at least: about ten words, few of them in links.
LEAST_LOOKS = 1.0

#: Elements and words that mark the main text.
MAIN_TAGS = frozenset(("article", "main"))
MAIN_WORDS = frozenset("article content post entry story main".split())
#: Words in names that tell what an element has or lacks, not what it is.
LAYOUT_WORDS = frozenset("has with no without".split())
#: How sure names and forms are of boilerplate: a hint yields to content inside, a name only to ``<main>``.
HINTED, NAMED = 1, 2
#: Words of a paragraph after which the main text has begun: what wraps the whole of it has opened by then.
BEGUN_WORDS = 20

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
                     r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|\Z)""", re.I)
_NAME_WORDS = re.compile(r"[a-z]+")


@dataclass
class Element:
    """An open element: its place in the tree, and what it says about the text in it."""

    tag: str
    number: int
    parent: Element | None
    depth: int
    aside: bool = False
    main: bool = False
    doubt: int = 0
    named_passage: bool = False

    def __post_init__(self) -> None:
        #: The nearest element around text in this one that begins and ends blocks.
        self.home = self.parent.home if self.tag in INLINE else self


@dataclass
class Block:
    """A run of text with the element that it hangs from."""

    text: str
    home: Element
    linked: int
    heading: bool


def _named(names: list[str]) -> tuple[bool, int]:
    """Whether the names in class and id mark the main text, and how sure they are of boilerplate.

    Whole names count before parts of names.
    """
    whole = set(names)
    if whole & ASIDE_WORDS:
        return False, NAMED
    if whole & MAIN_WORDS:
        return True, 0
    parts = [words for name in names if not (words := set(_NAME_WORDS.findall(name))) & LAYOUT_WORDS]
    doubts = [NAMED if 2 * len(words & ASIDE_WORDS) > len(words) else HINTED for words in parts if words & ASIDE_WORDS]
    return not doubts and any(words & MAIN_WORDS for words in parts), max(doubts, default=0)


def _opened(tag: str, attributes: str, parent: Element, number: int, begun: bool) -> Element:
    aside, main, doubt = parent.aside, parent.main, parent.doubt
    names, role, unseen = [], "", False
    if attributes.strip():
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name in ("class", "id"):
                names += value.split()
            elif name == "role":
                role = value
            elif name == "hidden" or name == "aria-hidden" and value == "true" or re.search(r"display\s*:\s*none", value):
                unseen = True
    content, own = _named(names) if names and tag not in ("html", "body") else (False, 0)
    if tag in MAIN_TAGS or content:
        main = True
        if tag == "main" or doubt == HINTED:
            doubt = 0
    if tag == "form":
        own = max(own, HINTED)
    elif tag in ASIDE_TAGS or role in ASIDE_ROLES or unseen or tag == "header" and not main:
        aside = True
    if own and tag in PASSAGE_TAGS and main and not aside and not doubt:
        return Element(tag, number, parent, parent.depth + 1, aside, main, doubt, True)
    if own and tag != "main" and not (tag == "article" and not parent.main):
        doubt = max(doubt, NAMED if begun else own)
    return Element(tag, number, parent, parent.depth + 1, aside, main, doubt)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single blanks."""
    top = here = Element("", 0, None, 0)
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = count = at = 0
    begun = False
    # How many elements of each name are open: an end without a beginning is passed over at once.
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked, begun
        text = " ".join(unescape("".join(parts)).split())
        if text:
            home = here.home
            blocks.append(Block(text, home, linked, home.tag in ("h1", "h2", "h3", "h4", "h5", "h6")))
            begun = begun or home.main and not home.aside and not home.doubt and text.count(" ") >= BEGUN_WORDS
        parts.clear()
        linked = 0

    def close(element: Element) -> Element:
        nonlocal links
        links -= element.tag == "a"
        opened[element.tag] -= 1
        return element.parent

    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            parts.append(text)
            linked += len(text) * (links > 0)
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        ending, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag in UNSEEN and not ending:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                body = re.compile(r"<body\b", re.I).search(html, at) if tag == "head" else None
                at = body.start() if body and (not end or body.start() < end.start()) else end.end() if end else len(html)
            parts.append(" ")
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
        else:
            end_block()
        if ending:
            if opened[tag]:
                while here.tag != tag:
                    here = close(here)
                here = close(here)
        elif tag not in VOID:
            group = ENDS_ITSELF.get(tag, set()) if tag in ENDS_ITSELF else set() if tag in INLINE else {"p"}
            # Elements within a line never belong to a group, so they are passed over together.
            open_ = here.home if group else top
            while open_ is not top and open_.tag not in group and (open_.tag == "p" or tag in ("td", "th")
                                                                  and open_.tag not in ("tr", "table")):
                open_ = open_.parent.home
            if open_ is not top and open_.tag in group:
                while here is not open_:
                    here = close(here)
                here = close(here)
            count += 1
            here = _opened(tag, attributes, here, count, begun)
            opened[tag] += 1
            links += tag == "a"
    end_block()
    return blocks


def evidence(block: Block, believed: int = HINTED) -> float:
    """What speaks for content (above 0) or boilerplate (below 0) in a block by itself.

    Doubts that are less sure than ``believed`` do not count.
    """
    home, words = block.home, block.text.count(" ") + 1
    if home.aside:
        return -20.0
    looks = min(3.0, math.log2(1 + words) - 2.5) - 4.0 * min(1.0, block.linked / len(block.text)) + block.heading
    if home.doubt >= believed or home.named_passage and looks < LEAST_LOOKS:
        return looks - 8.0
    return looks + 8.0 if home.main else looks


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks that are neighbours, or next of those that hang from the same element."""
    out, last = [], {}
    for i, block in enumerate(blocks):
        parent = block.home.parent.number if block.home.parent else 0
        if i:
            before = blocks[i - 1].home
            steps = abs(before.depth - block.home.depth) + 2 * ((before.parent and before.parent.number) != parent)
            out.append((i - 1, i, 1.5 / (1 + steps)))
        if last.get(parent, i - 1) != i - 1:
            out.append((last[parent], i, 1.0))
        last[parent] = i
    return out


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that costs least: -gain for each false positive, gain for each miss, and each parted edge.

    A maximum flow from the nodes with gains to those with losses, in phases of
    shortest paths. What the source still reaches afterwards is content.
    """
    n = len(gains)
    source, sink = n, n + 1
    to: list[int] = []
    left: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        left.extend((there, back))

    for i, gain in enumerate(gains):
        join(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                if left[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, node = [0] * (n + 2), [], source
        while True:
            if node == sink:
                flow = min(left[e] for e in path)
                for e in path:
                    left[e] -= flow
                    left[e ^ 1] += flow
                path, node = [], source
            elif tried[node] < len(out[node]):
                e = out[node][tried[node]]
                if left[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The main text of a whole page: its content blocks in order, parted by an empty line.

    Hints that cover most of a page's text say nothing about it, and neither do
    names that would leave no text at all.
    """
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    free, hinted = (sum(len(b.text) - b.linked for b in blocks if not b.home.aside and b.home.doubt == doubt)
                    for doubt in (0, HINTED))
    for believed in (HINTED if hinted <= free else NAMED, NAMED + 1):
        keep = minimum_cut([evidence(b, believed) for b in blocks], ties(blocks))
        if any(keep):
            break
    return "\n\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """(id, url, text) for every row; ``text`` is empty where a page is null or has no main text.

    Repeated rows are all kept; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(text=[main_text(h) for h in batch["html"]])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
