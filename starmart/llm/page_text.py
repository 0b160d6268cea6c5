"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each at the end of a path of tags from the
root. Elements that HTML or their names declare to be something else (menus,
notices, adverts, forms, reader comments, ...) are passed over. For each path,
the length of its text outside links and its punctuation are summed over its
blocks: running text is long and punctuated, the rest of a page is neither. The
two ratios are smoothed between neighbours in one element and fused; paths above
a threshold hold the content, and with them comes what stands in the same
article or element, such as headings, lists and short paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import table

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("""audio button canvas datalist head iframe math noscript object option script select
    style svg template textarea title video""".split())
ASIDE = frozenset(["aside", "dialog", "footer", "form", "header", "menu", "nav", "search"])
# Words that begin or end the class, id or role of elements beside the main text.
ASIDE_NAMES = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies discussion disqus footer form header login
    masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup
    promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe
    toolbar topbar widget""".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
# An element of these kinds ends an open one of the same kinds, up to the element around them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Elements whose text belongs to the element around them.
PARTS = frozenset("blockquote dd dl dt figcaption figure li ol table tbody td tfoot th thead tr ul".split())
SHARE_OF_MEAN = 0.3


class Element(NamedTuple):
    tag: str
    number: int
    path: int
    aside: str  # the tag or kind of mark that sets this element apart, else empty
    article: int  # number of the article around, 0 if none


class Block(NamedTuple):
    text: str
    tag: str
    path: int
    around: int
    top: bool  # directly in the page's body
    article: int
    linked: int


def _is_aside(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    for name in " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).split():
        words = [w.lower() for w in NAME_WORD.findall(name)]
        if words and not {"has", "with", "no", "without"} & set(words) and {words[0], words[-1]} & ASIDE_NAMES:
            return True
    return "hidden" in attrs


class PageReader(HTMLParser):
    """Blocks of text of one page with the paths of tags that lead to them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [Element("", 0, 0, "", 0)]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = len(self.open) - 1
            while at and self.open[at].tag not in BLOCKS:
                at -= 1
            own, at = self.open[at], max(at - 1, 0)
            while self.open[at].tag in PARTS:
                at -= 1
            around = self.open[at]
            self.blocks.append(Block(text, own.tag, own.path, around.number, around.tag in ("", "html", "body"),
                                     own.article, self.linked))
        self.parts, self.linked = [], 0

    def close_through(self, tags: set[str], within: set[str] = frozenset()) -> None:
        if not any(self.open_tags[t] for t in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.open_tags.subtract(e.tag for e in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = dict(attrs)
        if tag in BLOCKS:
            self.end_block()
            self.links = 0
            self.close_through({"p"})
            if tag in ENDS:
                self.close_through(*ENDS[tag])
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1
        if tag in VOID:
            return
        marked = tag in NO_TEXT or _is_aside(tag, names)
        if tag not in BLOCKS and not marked:
            return
        around = self.open[-1]
        aside, article = around.aside, around.article
        self.elements += 1
        if tag == "main" or tag == "article" and aside in ("form", "header") and not marked:
            aside = ""
        if tag in ("main", "article") and not marked:
            article = article or self.elements
        if not aside and (marked or tag in ASIDE) and not (article and "header" in (tag, *names.values())):
            aside = tag if tag in ASIDE else "marked"
        label = f"{tag}.{names.get('class') or ''}"
        path = self.paths.setdefault((around.path, label), len(self.paths) + 1)
        self.open.append(Element(tag, self.elements, path, aside, article))
        self.open_tags[tag] += 1

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif self.open_tags[tag]:
            if tag in BLOCKS:
                self.end_block()
            self.close_through({tag})

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside:
            self.parts.append(data)
            self.linked += self.links * len(data)


def _content(blocks: list[Block]) -> list[Block]:
    """The blocks on paths whose ratios tell of running text, and what belongs to them."""
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    count, plain, linked, marks = Counter(), Counter(), Counter(), Counter()
    for b in blocks:
        count[b.path] += 1
        plain[b.path] += len(b.text) - min(b.linked, len(b.text))
        linked[b.path] += b.linked
        marks[b.path] += len(PUNCTUATION.findall(b.text))
    ratio = {p: (plain[p] / n) * (1 + marks[p] / n) for p, n in count.items()}
    smooth = Counter()
    for i, b in enumerate(blocks):
        near = [ratio[o.path] for o in blocks[max(i - 1, 0):i] + blocks[i + 1:i + 2] if o.around == b.around]
        smooth[b.path] += (4 * ratio[b.path] + sum(near)) / (4 + len(near)) / count[b.path]
    mean = sum(smooth[p] * plain[p] for p in count) / max(sum(plain.values()), 1)
    chosen = {p for p in count if plain[p] and smooth[p] >= SHARE_OF_MEAN * mean}
    homes = {b.article or b.around for b in blocks if b.path in chosen and not (b.top and not b.article)}
    kept, follows = [], False
    for b in reversed(blocks):
        heading = b.tag in HEADINGS
        menu = b.linked and linked[b.path] > plain[b.path] and not heading
        follows = not menu and (b.path in chosen or (b.article or b.around) in homes or heading and follows)
        if follows:
            kept.append(b)
    return kept[::-1]


def main_text(html: str | None) -> str:
    """Main text of one page: a line per block, empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return "\n".join(b.text for b in _content(reader.blocks))


def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def add_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add each page's main text as the column ``out``; other columns stay.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by line breaks in page order. NULL and empty pages have
    an empty text. An existing column ``out`` is replaced.
    """
    return pages.withColumn(out, F.pandas_udf(_main_texts, "string")(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (add_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
