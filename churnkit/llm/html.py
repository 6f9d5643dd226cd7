"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by their path of tags from the root. Long runs of text outside links and much
punctuation mark the paths of an article; menus and notices have neither. Both ratios are smoothed over
the paths that share a parent, so headings and lists keep up with the paragraphs beside them, then fused and
compared with a threshold. Elements that can't hold an article's text, by their tag, role or class, are left out before.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements without text of the article: navigation, forms and what browsers don't show as text.
LEFT_OUT = frozenset("nav footer aside menu dialog form button select option textarea input script style noscript template iframe object svg canvas audio video head title".split())
ARTICLE = frozenset(("article", "main"))
ROLES_LEFT_OUT = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in a class or id that name what surrounds an article.
NAMES_LEFT_OUT = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Start tags that end an open element of the second kind, unless one of the third lies between.
ENDS_OPEN = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
#: The rest of a tag; a > in quotes doesn't end it.
ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
NAMED = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
#: Elements whose content is no markup and no text of the article: it ends at their end tag.
RAW = {tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")}
PUNCTUATION = re.compile(r"[.,;:!?。、，！？؟،]")
#: A path is content if its fused ratio reaches this share of the best path's.
THRESHOLD = 0.1
#: Open elements that are followed; what is nested deeper belongs to the last of them.
MOST_DEPTH = 200


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


class _Blocks:
    """Text blocks of a page in order, each with the path of block elements that holds it."""

    def __init__(self, html: str) -> None:
        self.open: list[tuple[str, str, bool]] = []  # tag, its name in paths, whether it is left out
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0
        at = 0
        while (start := html.find("<", at)) >= 0:
            self._text(html[at:start])
            at = self._markup(html, start)
        self._text(html[at:])
        self._end_block()

    def _markup(self, html: str, start: int) -> int:
        """Read what begins with a < and return where it ends. What a browser takes for unended markup reaches to the end."""
        if html.startswith("<!--", start):
            return end + 3 if (end := html.find("-->", start + 2)) >= 0 else len(html)
        if not (tag := TAG.match(html, start)):
            if html[start + 1 : start + 2] not in ("!", "?", "/"):
                self._text("<")
                return start + 1
            return html.find(">", start) + 1 or len(html)
        closes, name = tag[1], tag[2].lower()
        if attributes := ATTRIBUTES.match(html, tag.end()):
            end = attributes.end()
        elif not (end := html.find(">", tag.end()) + 1):
            return len(html)
        if closes:
            self._close((name,), ("td", "th", "table") if name in INLINE or name == "p" else ())
        elif name in RAW:
            return after.start() if (after := RAW[name].search(html, end)) else len(html)
        else:
            self._start(name, html[tag.end() : end - 1])
        return end

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(Block(tuple(name for _, name, _ in self.open if name), text, self.linked))
        self.pieces, self.linked = [], 0

    def _close(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                if any(name for _, name, _ in self.open[i:]):
                    self._end_block()
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            self.pieces.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if block := tag not in INLINE:
            self._end_block()
        if len(self.open) >= MOST_DEPTH:
            return
        if block:
            self._close(("p",), ("button", "table", "td", "th", "object"))
        if tag in ENDS_OPEN:
            self._close(*ENDS_OPEN[tag])
        given = {name.lower(): a or b or c for name, a, b, c in NAMED.findall(attributes)} if attributes else {}
        names = re.findall("[a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower()) if given else []
        left_out = (
            bool(self.open and self.open[-1][2])
            or tag in LEFT_OUT
            or tag == "header" and not any(t in ARTICLE for t, _, _ in self.open)
            or tag not in ("html", "body") and not NAMES_LEFT_OUT.isdisjoint(names)
            or given.get("role", "").lower() in ROLES_LEFT_OUT
            or "hidden" in given
        )
        self.open.append((tag, ".".join([tag, *names]) if block else "", left_out))

    def _text(self, text: str) -> None:
        if text and not (self.open and self.open[-1][2]):
            text = unescape(text) if "&" in text else text
            self.pieces.append(text)
            if any(tag == "a" for tag, _, _ in self.open):
                self.linked += len(text.strip())


def blocks_of(html: str) -> list[Block]:
    return _Blocks(html).blocks


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """The fused ratio of each path: characters outside links for each block, times punctuation marks for each block."""
    own: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in blocks:
        share = max(0.0, 1 - block.linked / len(block.text))
        for i, value in enumerate((1.0, len(block.text) * share, len(PUNCTUATION.findall(block.text)) * share)):
            own[block.path][i] += value
    parents: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, sums in own.items():
        for i, value in enumerate(sums):
            parents[path[:-1]][i] += value
    scores = {}
    for path, (n, characters, marks) in own.items():
        n_parent, characters_parent, marks_parent = parents[path[:-1]]
        scores[path] = (characters / n + characters_parent / n_parent) / 2 * (1 + (marks / n + marks_parent / n_parent) / 2)
    return scores


def main_text(html: str) -> str:
    """The blocks of the article, joined by line ends; empty if the page has none."""
    blocks = blocks_of(html)
    if marked := [b for b in blocks if any(name.split(".")[0] in ARTICLE for name in b.path)]:
        blocks = marked
    scores = path_scores(blocks)
    least = THRESHOLD * max(scores.values(), default=0)
    in_article = {b.path for b in marked if b.linked < len(b.text) / 2}
    return "\n".join(b.text for b in blocks if scores[b.path] >= least or b.path in in_article)


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per input row: (page_id, url, text, n_chars).

    text is the article of the page without what surrounds it: character references are decoded, white space inside a block
    becomes one space, and blocks stand in page order with one line end between them. n_chars counts its
    code points. Null and empty pages, and those without an article, have an empty text. Ids and URLs may be
    null or repeat; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html")):
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema[page_id].dataType.simpleString()
    return pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
