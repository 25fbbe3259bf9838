"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  Each block gets a score for content
against boilerplate from its place in the page, its length and its share of
link text.  Neighbouring blocks, and siblings in the page's tree, are tied
together, and the labelling that costs least (``min_cut``) decides.  A page of
which nothing counts as content gives the text in its least marked places.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.min_cut import min_cut_labels
from tillbook.sources.tables import read_table

_REST = r"(?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)"
# Of the elements removed with all they hold, only svg can close itself.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|object)(?=[\s/>])"
    rf"(?!(?<=svg){_REST}(?<=/)>)[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>{_REST})>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>", re.S | re.I)
# A comment, or an element removed with all it holds, without its end.
_OPEN = re.compile(r"<!--(?!.*-->\Z)|<(script|style|noscript|template|svg|iframe|textarea|object)\b(?!.*</\1\s*>\Z)(?!.*/>\Z)",
                   re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements that do not break the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup svg time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav header footer aside form button select menu dialog head title label fieldset".split())
# Words in class, id and role values.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer form header legal login menu modal nav navbar navigation newsletter notice "
    "notices notification pagination popup promo promotion related respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Elements, and words beside the above in a class, that tell a wrapper around the
# article (a form for the whole page, "with-sidebar") from what the name says.
ASIDE = frozenset("aside footer nav".split())
LAYOUT_WORDS = frozenset("bottom category closed disabled enabled fixed form has header left no open right sticky "
                         "page tag top with without".split())
WRAPPERS = frozenset("fieldset form".split())

PLACE = 8.0       # score of a place that marks content, or boilerplate if negative
CONTROL = -PLACE - 1  # score of a title, button or other part that is never the text
OUTSIDE = -2 * PLACE  # score of a place where even an <article> is not the page's own
LONG_TEXT = 2.0   # score of a text of LONG_WORDS words or more
LONG_WORDS = 30
SHORT_TEXT = -0.7  # score of a text without words
LINK_TEXT = -4.0  # score of a text that is all links
NEXT = 1.0        # tie between neighbouring blocks
SIBLING = 1.0     # tie between a block and the block before it with the same parent


def _place(name: str, rest: str, inherited: float, inside: bool) -> float:
    """Score of an element's place; without a mark of its own, its parent's.
    ``inside`` tells that it stands within an article."""
    if name == "main":
        return PLACE
    if name in BOILERPLATE and not (name == "header" and inside):
        return min(inherited, OUTSIDE if name in ASIDE else -PLACE if name in WRAPPERS else CONTROL)
    if name == "article" and inherited <= OUTSIDE:
        return inherited
    if "=" in rest and name not in ("html", "body"):
        marks = [set(_WORD.findall(mark)) for value in _NAMED.findall(rest) for mark in value.lower().split()]
        outside = any(m & BOILERPLATE_WORDS and not m & LAYOUT_WORDS for m in marks)
        if name == "article":
            own = not inside and any(m & CONTENT_WORDS and not m & BOILERPLATE_WORDS for m in marks)
            return OUTSIDE if outside and not own else PLACE
        if any(m & BOILERPLATE_WORDS for m in marks):
            return min(inherited, OUTSIDE if outside else -PLACE)
        if inherited >= 0 and any(m & CONTENT_WORDS for m in marks):
            return PLACE / 2
    return PLACE if name == "article" else inherited


def _blocks(page: str) -> Iterator[tuple[str, float, float, int]]:
    """``(text, place, share of link text, parent)`` of each block."""
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    held: dict[str, int] = {}
    parts: list[str] = []
    linked, in_link, parent, at = 0, False, 0, 0
    until = page.rfind(">") + 1   # no tag ends behind it
    ends = {name: max(page.rfind("</" + name), page.rfind("</" + name.upper())) for name in ASIDE}

    def block():
        nonlocal parts, linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        out = (text, stack[-1][1], min(1.0, linked / max(1, len(raw))), stack[-1][2])
        parts, linked = [], 0
        return out

    def close(name: str) -> None:
        while held.get(name):
            top = stack.pop()[0]
            held[top] -= 1
            if top == name:
                return

    for tag in _TAG.finditer(page, 0, until):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            if at == until and _OPEN.match(tag[0]):
                at = len(page)   # a comment or script that never ends
            continue
        if name == "a":
            in_link = not tag["end"]
        if name in INLINE:
            continue
        if parts and (made := block())[0]:
            yield made
        if name in VOID:
            continue
        if tag["end"]:
            close(name)
            continue
        if at > ends.get(name, at):   # never closed, so it doesn't hold what follows
            continue
        if name in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and stack[-1][0] == name:
            close(name)
        if name == "body":
            close("head")
        parent += 1
        stack.append((name, _place(name, tag["rest"] or "", stack[-1][1], held.get("article", 0) > 0), parent))
        held[name] = held.get(name, 0) + 1
    parts.append(page[at:].partition("<!--")[0])
    if (made := block())[0]:
        yield made


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks in order, joined by spaces."""
    blocks = list(_blocks(page or ""))
    scores, edges, last = [], [], {}
    for i, (text, place, links, parent) in enumerate(blocks):
        words = min(1.0, (text.count(" ") + 1) / LONG_WORDS)
        scores.append(place + SHORT_TEXT + (LONG_TEXT - SHORT_TEXT) * words + LINK_TEXT * links)
        if i:
            edges.append((i - 1, i, NEXT))
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    labels = min_cut_labels(scores, edges)
    if not any(labels):
        least = max((place for _, place, _, _ in blocks), default=OUTSIDE)
        labels = [place == least and least >= -PLACE and links < 1 for _, place, links, _ in blocks]
    return " ".join(b[0] for b, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages``.

    Null, empty and unreadable pages have the text ``""``.  Repeated rows stay;
    other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
