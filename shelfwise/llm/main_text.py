"""Main text of web pages by tag-path ratios.

Menus, adverts and other furniture sit on their own tag paths, and articles put much text and punctuation on few paths.
Each container is rated by the text and punctuation directly in it, smoothed with the mean of its tag path, so that one
story outweighs many cards. What lies within a rated container counts with it, unless that holds nearly the whole page:
then only what interrupts its text does. <article> and <main> add to a rating, names of furniture in class, id or role
take from it, and blocks far below the page's best are dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)"
                   r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
                   r"|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)"
                   r"|<[!?/][^>]*(?:>|\Z)", re.S)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?、。，،؟]")

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "picture", "q", "s", "samp", "small", "source", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"article", "aside", "blockquote", "body", "button", "dialog", "div", "dl", "fieldset", "figure", "footer",
              "form", "header", "main", "menu", "nav", "ol", "section", "select", "table", "ul"}
# Their content is no markup: it ends at their own end tag only.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "noframes", "noembed", "xmp", "svg"}
FURNITURE = {"aside", "button", "dialog", "footer", "form", "menu", "nav", "select"}
# Words of class, id and role that name furniture.
LABELS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu",
          "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
          "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
HEADERS = {"header", "masthead"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# They continue the text before them.
FLOW = {"blockquote", "dl", "figure", "ol", "table", "ul"}
BONUS, LABELLED, LEAST = 2.0, 0.1, 0.25
NEARLY = 0.9
# Elements nested deeper belong to the container at this depth, as each block counts for all that hold it.
DEEPEST = 64


class Container:
    """An element that holds blocks, with characters and marks of the text in it.

    ``chars`` counts all text and ``other`` that of furniture and links; ``inside`` is the rest, ``own`` what of the rest
    stands directly in it, and ``first`` and ``last`` are the blocks where that begins and ends.
    """

    def __init__(self, name: str, labels: set[str], parent: Container | None, hidden: bool):
        self.name, self.parent, self.hidden = name, parent, hidden
        self.depth = parent.depth + 1 if parent else 0
        self.labelled = bool(labels & (LABELS | HEADERS))
        # Stands for the tag path; a number, as pages may nest thousands deep.
        self.kind = hash((parent.kind if parent else 0, name, *sorted(labels)))
        self.chars = self.other = 0
        self.inside, self.own = [0, 1], [0, 1]
        self.first, self.last = -1, -1
        # Whether it lies in or holds <main>, or holds a first-level heading.
        self.title = False

    def around(self) -> list[Container]:
        """This container and those that hold it, innermost first."""
        out, at = [], self
        while at:
            out.append(at)
            at = at.parent
        return out


class Block(NamedTuple):
    text: str
    within: Container
    plain: bool
    heading: str


class Blocks:
    """Text blocks of a page in order, each with its container; the first container is the page."""

    def __init__(self, page: str):
        self.found: list[Block] = []
        self.at = self.page = Container("body", set(), None, False)
        self.deeper: Counter[str] = Counter()
        self.text: list[str] = []
        self.in_link = False
        self.plain = False
        self.heading = ""
        at = 0
        while m := TOKEN.search(page, at):
            self.add(page[at:m.start()])
            at = m.end()
            name = (m[2] or m[5] or "").lower()
            if name in RAW and not (m[1] or m[4]):
                if name != "svg":
                    self.end_block()
                close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
                at = close.start() if close else len(page)
            elif name == "br":
                self.text.append(" ")
            elif name == "a":
                self.in_link = not (m[1] or m[4])
            elif name and name not in INLINE:
                self.end_block()
                self.heading = name if name in HEADINGS and not (m[1] or m[4]) else ""
                if name in CONTAINERS:
                    self.leave(name) if m[1] or m[4] else self.enter(name, m[3] or m[6] or "")
        self.add(page[at:])
        self.end_block()

    def add(self, text: str) -> None:
        self.text.append(text)
        self.plain |= not self.in_link and not text.isspace() and text != ""

    def enter(self, name: str, attributes: str) -> None:
        if name == "body":
            return
        if self.at.depth == DEEPEST:
            self.deeper[name] += 1
            return
        labels = {w for x in LABEL.findall(attributes) for w in re.split(r"[\W_]+", "".join(x).lower())} - {""}
        site_header = name in HEADERS and not any(c.name in ARTICLE for c in self.at.around())
        self.at = Container(name, labels, self.at, self.at.hidden or name in FURNITURE or site_header)

    def leave(self, name: str) -> None:
        """Close the innermost open container of this name, with all that was left open in it."""
        if self.deeper[name]:
            self.deeper[name] -= 1
            return
        found = next((c for c in self.at.around() if c.name == name and c.parent), None)
        if found:
            self.at = found.parent
            self.deeper.clear()

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.text)).split())
        if text:
            self.count(Block(text, self.at, self.plain, self.heading))
        self.text, self.plain = [], False

    def count(self, block: Block) -> None:
        shown = block.plain and not self.at.hidden
        marks = len(PUNCTUATION.findall(block.text))
        around = self.at.around()
        title = not self.at.hidden and (block.heading == "h1" or any(c.name == "main" for c in around))
        for c in around:
            c.chars += len(block.text)
            c.other += 0 if shown else len(block.text)
            c.title |= title
            if shown:
                c.inside = [c.inside[0] + len(block.text), c.inside[1] + marks]
        if shown:
            self.at.own = [self.at.own[0] + len(block.text), self.at.own[1] + marks]
            self.at.first = len(self.found) if self.at.first < 0 else self.at.first
            self.at.last = len(self.found)
        if not self.at.hidden:
            self.found.append(block)


def _ratings(blocks: list[Block], page: Container) -> tuple[dict[Container, float], set[Container]]:
    """How much text and punctuation speaks for each container, and which containers hold nearly the whole page."""
    containers = {c for b in blocks for c in b.within.around()}
    whole = {c for c in containers if c.chars >= NEARLY * page.chars and 2 * c.other >= page.other
             and (page.other or c.name != "article")}
    fused = {c: BONUS * (c.inside[0] * c.inside[1]) ** 0.5 if c.name in ARTICLE and c not in whole
             else (c.own[0] * c.own[1]) ** 0.5 for c in containers}
    kinds = defaultdict(list)
    for c, x in fused.items():
        if x:
            kinds[c.kind].append(x)
    return {c: (x * sum(kinds[c.kind]) / len(kinds[c.kind])) ** 0.5 if x else 0.0 for c, x in fused.items()}, whole


def _doubted(c: Container, page: Container) -> bool:
    """Whether a label speaks against a container: a wrapper of the story may be named after another of its parts."""
    share = c.inside[0] / max(1, page.inside[0])
    return c.labelled and not (share > 0.1 if c.title else share > 0.5 and not page.title)


def _score(at: int, block: Block, ratings: dict[Container, float], whole: set[Container], page: Container) -> float:
    """The best rating around a block, less what labels on the way say against it."""
    best, doubt, below = 0.0, 1.0, None
    if not block.plain:
        best = len(block.text) ** 0.5
    for c in block.within.around():
        amid = c.first < at < c.last
        follows = below is not None and below.name in FLOW and 0 <= c.first < at
        if amid or (block.plain and (below is None or c not in whole or follows)) or c.name in ARTICLE and c not in whole:
            best = max(best, doubt * ratings[c])
        if _doubted(c, page):
            doubt *= LABELLED
            best *= LABELLED
        below = c
    return best


def _keep_siblings(blocks: list[Block], kept: list[bool], page: Container) -> None:
    """Keep what belongs to a story by its place: later blocks of links only, and sections beside a kept section.

    A block of links in the story's own container is part of it, as menus have containers of their own; and one long section
    shows that the others of its kind are no furniture, however short.
    """
    story = {b.within for b, k in zip(blocks, kept, strict=True) if k and b.plain and b.within is not page}
    sections = {c for x in story for c in x.around() if c.name == "section" and not _doubted(c, page)}
    kinds = {(c.parent, c.kind) for c in sections}
    begun = set()
    for i, b in enumerate(blocks):
        around = b.within.around()
        beside = next((k for k, c in enumerate(around) if (c.parent, c.kind) in kinds and c not in sections), None)
        if beside is not None and b.plain and not any(c.labelled for c in around[:beside]):
            kept[i] = True
        elif not b.plain and b.within in begun and not b.within.labelled:
            kept[i] = True
        if kept[i] and b.plain and b.within in story:
            begun.add(b.within)


def main_text(page: str) -> str:
    """The page's content blocks in order, two line feeds between them; empty if there is none."""
    found = Blocks(page)
    blocks = found.found
    ratings, whole = _ratings(blocks, found.page)
    scores = [_score(i, b, ratings, whole, found.page) for i, b in enumerate(blocks)]
    least = LEAST * max(scores, default=0)
    kept = [x > least for x in scores]
    _keep_siblings(blocks, kept, found.page)
    for i in reversed(range(len(blocks) - 1)):
        # A heading goes with the text that it heads.
        if blocks[i].heading and kept[i + 1]:
            apart = set(blocks[i].within.around()) - set(blocks[i + 1].within.around())
            kept[i] |= not any(_doubted(c, found.page) for c in apart)
    return "\n\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; a null page has an empty text."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in batches:
            yield pa.array([main_text(x.as_py() or "") for x in found], pa.string())

    return pages.select("page_id", "url", extracted.asNondeterministic()("html").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
