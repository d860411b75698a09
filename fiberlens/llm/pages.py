"""The main text of web pages, by the ratios of text to tag paths.

Every block of text lies at the end of a path of tags from the root. Content sits in
long, punctuated blocks that share a path; menus and notices in short ones. Per path, the
length of text outside links and the punctuation are averaged over its blocks, smoothed
over neighbouring blocks in page order, and fused by multiplication. Blocks above a
threshold are content, wherever they stand. Headings and short blocks next to them belong
to the article too, unless they are link lists, notices or teasers.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content isn't text of the page.
UNREAD = ("script", "style", "template", "noscript", "title", "textarea", "select", "iframe", "svg", "math", "object")
#: Elements that never hold article text.
ASIDE = frozenset(("nav", "footer", "aside", "button", "dialog", "menu"))
#: What names (class, id or role) call things beside an article.
ASIDE_NAMES = (
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "discussion", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notification", "popup", "promo", "reactions", "recommended", "related", "replies", "respond", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
)
#: Words that say nothing about the content. A name with any other word, as in
#: "social-history", doesn't mark an aside.
PLAIN_NAMES = frozenset((
    "area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "column", "container", "content", "form", "group", "header",
    "icons", "inner", "item", "items", "left", "links", "list", "message", "outer", "page", "panel", "post", "posts", "primary", "right",
    "secondary", "section", "side", "signup", "site", "slot", "text", "thread", "title", "top", "unit", "wrap", "wrapper",
))
#: Elements that hold the page or its article whatever their names.
NEVER_ASIDE = frozenset(("html", "body", "main", "article"))
#: Elements that end a line of text, those without content, and those a new one closes.
BLOCKS = frozenset((
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
))
EMPTY = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
CLOSED_BY_SAME = frozenset(("li", "dd", "dt", "tr", "td", "th", "option"))
LISTS = ("ul", "ol", "dl", "table", "select")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that group others. A notice has one of its own; a paragraph of the article that
#: speaks of such things doesn't.
GROUPS = frozenset(("div", "section", "header", "center", "address", "details", "fieldset"))
#: Weights of a block's neighbours when ratios are smoothed.
SMOOTHING = (0.25, 0.5, 0.25)

# Quotes count only after an equals sign. Repetitions never give back what they took, and a tag
# without an end takes the rest, so the time is proportional to the page's length.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(UNREAD)})(?=[\s/>])(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、]")
# Wording of notices and of links to formalities, where it makes up a sentence.
_NOTICE = re.compile(
    r"©|\(c\) ?\d|^copyright\b"
    r"|(?:^|[.!|] )(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)\W*(?:$|[.!|] )"
    r"|\b(?:uses?|accept|allow|verwende[nt]|utilis\w+|utiliza\w*)\b.{0,20}\bcookies\b|\bcookie (?:policy|settings)\b|\b(?:your|our) privacy\b"
    r"|\bsubscribe (?:to|now)\b|\bsign up (?:for|to|now)\b|\b(?:log|sign) in to\b"
    r"|^(?:(?:advertisement|sponsored|share(?: this)?|read more|skip to (?:main )?content|contact(?: us)?|about us|imprint|impressum"
    r"|privacy(?: policy)?|terms(?: of (?:use|service))?|site ?map|kontakt|datenschutz|contacto|aviso legal|mentions légales)(?:\W+|$))+$",
    re.IGNORECASE,
)
_COMMENTS = re.compile(
    r"^\W*\d*\s*(?:reader |leser|user )?(?:comments?|kommentare?|comentarios?|commentaires?)\W*\d*\W*$|^\d+ (?:replies|responses)$|^leave a (?:comment|reply)\b",
    re.IGNORECASE,
)
_BIT = {name: 1 << k for k, name in enumerate((*ASIDE_NAMES, "<form>"))}


class Block(NamedTuple):
    """A block of text, the number of the element that holds it, and its links: how many
    pieces of the text are linked, and their length."""

    element: int
    text: str
    links: int
    linked: int


def _aside_names(tag: str, attributes: str) -> int:
    """The aside names that mark an element, as bits."""
    if tag in NEVER_ASIDE:
        return 0
    found = _BIT["<form>"] if tag == "form" else 0
    if "=" in attributes:
        for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            marks = [_BIT[w] for w in words if w in _BIT]
            if marks and all(w in _BIT or w in PLAIN_NAMES for w in words):
                for mark in marks:
                    found |= mark
    return found


class Page:
    """A page's blocks of text in order, character references decoded, and the elements that
    hold them. Elements are numbered as they open, so each one's number is greater than its
    parent's; number 0 is the page."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.names, self.path, self.aside = [""], [0], [0], [0], [False]
        self.blocks: list[Block] = []
        self._paths: dict[tuple[int, str], int] = {}
        self._open: list[tuple[str, int]] = []  # open tags, and the element that each stands in or is
        self._at: dict[str, list[int]] = defaultdict(list)  # where on that stack each tag is
        self._last_block, self._last_other = [-1], [-1]  # and blocks, with and without paragraphs
        self._pieces: list[str] = []
        self._linked: list[str] = []
        at = 0
        for markup in _MARKUP.finditer(source):
            self._add(source[at : markup.start()])
            at = markup.end()
            if tag := (markup[3] or "").lower():
                self._tag(tag, bool(markup[2]), markup[4])
        self._add(source[at:])
        self._end_block()

    def _add(self, piece: str) -> None:
        self._pieces.append(piece)
        if self._at["a"] and piece and not piece.isspace():
            self._linked.append(piece)

    def _end_block(self) -> None:
        if text := " ".join(html.unescape("".join(self._pieces)).split()):
            length = sum(len(" ".join(html.unescape(t).split())) for t in self._linked)
            self.blocks.append(Block(self._open[-1][1] if self._open else 0, text, len(self._linked), min(length, len(text))))
        self._pieces, self._linked = [], []

    def _close(self, tag: str, not_below: int) -> None:
        """Closes the last ``tag`` and what stands in it, if it is above ``not_below``."""
        if self._at[tag] and self._at[tag][-1] > not_below:
            for gone in range(len(self._open) - 1, self._at[tag][-1] - 1, -1):
                self._at[self._open.pop()[0]].pop()
                for blocks in (self._last_block, self._last_other):
                    if blocks[-1] == gone:
                        blocks.pop()

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        if tag in BLOCKS:
            self._end_block()
        if tag in EMPTY:
            return
        if closes:
            self._close(tag, -1 if tag in BLOCKS else self._last_block[-1])
            return
        if tag in BLOCKS:
            self._close("p", self._last_other[-1])
        if tag in CLOSED_BY_SAME:
            self._close(tag, max((self._at[t][-1] for t in LISTS if self._at[t]), default=-1))
        if tag == "a":
            self._close("a", self._last_block[-1])
            if "href" not in attributes.lower():
                return
        element, names = self._open[-1][1] if self._open else 0, _aside_names(tag, attributes)
        if tag in BLOCKS or tag in ASIDE or names:
            self.tag.append(tag)
            self.parent.append(element)
            self.names.append(names)
            self.path.append(self._paths.setdefault((self.path[element], tag), len(self._paths) + 1))
            self.aside.append(self.aside[element] or tag in ASIDE)
            element = len(self.tag) - 1
        self._at[tag].append(len(self._open))
        if tag in BLOCKS:
            self._last_block.append(len(self._open))
            if tag != "p":
                self._last_other.append(len(self._open))
        self._open.append((tag, element))

    def inherited(self, value, start) -> list:
        """For each element, ``value`` of its number and of what its parent has."""
        out = [start]
        for element in range(1, len(self.tag)):
            out.append(value(element, out[self.parent[element]]))
        return out

    def sums(self, values: list[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the (element, value) in it."""
        out = [0] * len(self.tag)
        for element, value in values:
            out[element] += value
        for element in range(len(self.tag) - 1, 0, -1):
            out[self.parent[element]] += out[element]
        return out


def _content(page: Page, found: list[Block]) -> list[bool]:
    """Which blocks the ratios of their tag paths mark as content."""
    groups: dict[int, list[int]] = defaultdict(list)
    for k, block in enumerate(found):
        groups[page.path[block.element]].append(k)
    ratios = np.empty((2, len(found)))
    for members in groups.values():
        lengths = [len(found[k].text) - found[k].linked for k in members]
        marks = [1 + len(_PUNCTUATION.findall(found[k].text)) for k in members]
        ratios[:, members] = [[sum(lengths) / len(members)], [sum(marks) / len(members)]]
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = sum(w * padded[:, k : k + len(found)] for k, w in enumerate(SMOOTHING))
    # Neighbours lower a block's ratio but don't raise it: a notice between paragraphs stays short.
    fused = np.minimum(smooth[0] * smooth[1], ratios[0] * ratios[1])
    # A path can hold both paragraphs and links; linked blocks count only on pages without others.
    fused *= [2 * b.linked <= len(b.text) for b in found]
    return (fused >= min(fused.std(), fused.max())).tolist()


def _without_asides(page: Page, found: list[Block]) -> list[Block]:
    """The blocks outside elements whose names mark an aside. A name counts for nothing on
    a page whose main content stands under it."""
    names = page.inherited(lambda e, above: above | page.names[e], 0)
    if not any(names):
        return found
    size = [len(b.text) if c else 0 for b, c in zip(found, _content(page, found), strict=True)]
    plain = [k for k, b in enumerate(found) if not names[b.element]]
    first = next((k for k in plain if size[k]), len(found))
    void = 0
    for bit in _BIT.values():
        held = [k for k, b in enumerate(found) if names[b.element] & bit]
        # Comments can be longer than the article, but follow it; an advert is a block by itself.
        if held and 2 * sum(size[k] for k in held) > sum(size) and (not plain or len(held) > 1 and held[0] < first):
            void |= bit
    return [b for b in found if not names[b.element] & ~void]


def _without_comments(page: Page, found: list[Block], content: list[bool]) -> list[Block]:
    """The blocks before a heading that announces comments and outside the element that it
    opens. Where the heading stands among the article's own blocks, all that follow it in their
    element are comments. Only a heading after some content counts."""
    first = content.index(True) if any(content) else len(found)
    for k in range(first + 1, len(found)):
        if page.tag[found[k].element] in HEADINGS and _COMMENTS.search(found[k].text):
            holder = page.parent[found[k].element]
            inside = page.inherited(lambda e, above, holder=holder: above or e == holder, holder == 0)
            return [b for n, b in enumerate(found) if n < k or not inside[b.element]]
    return found


def _is_boilerplate(page: Page, wrapper: int, members: list[Block], before: bool) -> bool:
    """Whether an element next to the content, without content itself, is a link list or a
    notice. ``before`` the content a single link is enough."""
    tags = {page.tag[b.element] for b in members}
    if sum(b.links for b in members) > (not before) and 2 * sum(b.linked for b in members) > sum(len(b.text) for b in members):
        return page.tag[wrapper] not in HEADINGS and "h1" not in tags
    return page.tag[wrapper] in GROUPS and HEADINGS.isdisjoint(tags) and any(_NOTICE.search(b.text) for b in members)


def main_text(source: str | None) -> str:
    """The article's blocks, one a line; '' if there is none."""
    page = Page(source or "")
    found = _without_asides(page, [b for b in page.blocks if not page.aside[b.element]])
    found = _without_comments(page, found, _content(page, found)) if found else found
    if not found:
        return ""
    content = _content(page, found)
    article = page.inherited(lambda e, above: e if page.tag[e] == "article" else above, 0)
    size = [(b.element, len(b.text)) for b, c in zip(found, content, strict=True) if c]
    if 2 * sum(n for e, n in size if not article[e]) > sum(n for _, n in size):
        # The main text isn't in an <article>, so those that link elsewhere are teasers.
        teasers = {article[b.element] for b in found if b.linked == len(b.text)} - {0}
        teaser = page.inherited(lambda e, above: above or e in teasers, False)
        content = [c and not teaser[b.element] for b, c in zip(found, content, strict=True)]

    n_content = page.sums([(b.element, 1) for b, c in zip(found, content, strict=True) if c])
    # What is next to the content: the <article> or <main> that holds it, or else the
    # element that holds all of it, and that one's neighbours.
    inner = page.sums([(page.parent[b.element], 1) for b, c in zip(found, content, strict=True) if c])
    root = page.parent[max(e for e, n in enumerate(inner) if n == inner[0])]
    named = page.inherited(lambda e, above: above or bool(n_content[e]) and page.tag[e] in ("article", "main"), False)
    below_root = page.inherited(lambda e, above: above or e == root, root == 0)
    foreign = page.inherited(lambda e, above: above or not n_content[e] and page.tag[e] == "article", False)
    header = page.inherited(lambda e, above: above or not n_content[e] and page.tag[e] == "header", False)
    wrapper = page.inherited(lambda e, above: 0 if n_content[e] else above or e, 0)

    wrappers: dict[int, list[int]] = defaultdict(list)
    keep = list(content)
    for k, block in enumerate(found):
        e = block.element
        if content[k] or foreign[e]:
            continue
        if named[e] or not any(named) and below_root[e] and not header[e]:
            if wrapper[e]:
                wrappers[wrapper[e]].append(k)
            else:
                keep[k] = True
    first = content.index(True)
    for e, members in wrappers.items():
        if not _is_boilerplate(page, e, [found[k] for k in members], members[-1] < first):
            for k in members:
                keep[k] = True

    # A title can stand farther off.
    tags = [page.tag[b.element] for b in found[:first]]
    if "h1" in tags and not any(kept and tag in HEADINGS for kept, tag in zip(keep, tags, strict=False)):
        keep[max(k for k, tag in enumerate(tags) if tag == "h1")] = True
    return "\n".join(b.text for b, kept in zip(found, keep, strict=True) if kept)


def page_text(page: Column) -> Column:
    """The main text of an HTML page; '' for null."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return of(page)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = spark.read.parquet(f"{base}/pages.parquet")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
