"""Main text of web pages, with a style tree for each site."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import merge_join
from .words import slices

# Elements without text of their own, elements that never hold an article's text, and elements that start a new block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOISE = frozenset(
    "nav footer aside form script style noscript template iframe object svg head title button select textarea dialog menu".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Names of parts that other people wrote.  They differ from page to page, so only their name tells them.
FOREIGN = frozenset("ad ads advert adverts advertisement advertisements sponsored comment comments disqus replies respond".split())
# Names such as "comments-open" say something about a page, not what a part holds.
STATES = frozenset("open closed enabled disabled no has with without".split())
# Words in class, id and role attributes that often mark boilerplate; the site's other pages decide.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored promo promotion nav navbar navigation menu"
    " breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent notice notices newsletter subscribe popup modal"
    " comment comments disqus replies respond share sharing social related widget login signup search complementary contentinfo".split()
)
HEADINGS = frozenset("header hgroup h1 h2 h3 h4 h5 h6".split())
CLOSES = {"li": ("li",), "p": ("p",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.3


def _words(name: str) -> list[str]:
    return [word for word in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if word]


def _is_foreign(named: str) -> bool:
    """Whether one of an element's names starts or ends with a word for adverts or comments, as in "comments-area"."""
    names = [words for name in named.split() if (words := _words(name))]
    return any(not FOREIGN.isdisjoint((words[0], words[-1])) and STATES.isdisjoint(words) for words in names)


class Blocks(HTMLParser):
    """Blocks of text of one page, as (path of styled elements, inside an article, noise, doubt, text).

    Doubt is 2 in a part named like boilerplate, 1 if an article lies in it or around it, or else 0.
    Missing end tags are closed as browsers do; stray ones are ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]
        self.parts: list[str] = []
        self.blocks: list[tuple[str, bool, bool, int, str]] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((*self.stack[-1][1:], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self._end_block() if tag == "hr" else self.parts.append(" ")
            return
        if tag in BLOCKS or tag in NOISE:
            self._end_block()
            self._close_open(tag)
        _, path, article, noise, doubt = self.stack[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        words = set(_words(named))
        noise = noise or tag in NOISE or tag == "header" and not article
        inside = article or tag in ("article", "main") and not noise
        if tag in ("article", "main"):
            doubt = min(doubt, 1)
            noise = noise or article and _is_foreign(named)  # an article in an article is a comment or a teaser
        elif tag not in ("html", "body") and not (article and (tag in HEADINGS or "header" in words)):
            noise = noise or _is_foreign(named)
            doubt = max(doubt, 2 - article) if words & NOISE_WORDS else doubt
        styled = tag in BLOCKS or tag in NOISE
        self.stack.append((tag, f"{path}/{tag}.{named}" if styled else path, inside, noise, doubt))

    def _close_open(self, tag: str) -> None:
        """End an element that this one can't lie in, such as a paragraph before a block."""
        ends = CLOSES.get(tag, ("p",) if tag in BLOCKS else ())
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i][0]
            if name in ends:
                del self.stack[i:]
                return
            if name in BLOCKS and name not in ("p", "li", "td", "th", "dt", "dd"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in NOISE:
            self._end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in ("article", "body", "main") and tag not in ("html", "body", "main", "article"):
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("path", pa.string()), ("article", pa.bool_()), ("noise", pa.bool_()), ("doubt", pa.int32()), ("text", pa.string())])
    names = ("path", "article", "noise", "doubt", "text")
    for batch in batches:
        for part in slices(batch, "html"):
            rows = [[dict(zip(names, b)) for b in Blocks(html or "").blocks] for html in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(rows, pa.list_(block))], names=["page_id", "url", "blocks"]
            )


def page_blocks(pages: DataFrame) -> DataFrame:
    """Blocks of text of each row of ``pages(page_id, url, html)``, in page order."""
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        _parsed, f"page_id {kind}, url string, blocks array<struct<path:string,article:boolean,noise:boolean,doubt:int,text:string>>"
    )


def _key(block: Column) -> Column:
    """Names the text of a block and its branch of the style tree."""
    return F.xxhash64(block["path"], block["doubt"], block["text"])


def _judged(block: Column) -> Column:
    return ~block["noise"] & (~block["article"] | (block["doubt"] > 0))


def boilerplate(blocks: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Keys of the blocks that each site's style tree shows to be boilerplate: ``(page, gone)``.

    ``blocks(host, page, blocks)`` are merged by host and path of styled elements; pages with equal
    content have the same ``page`` and count once.  A branch's importance is the entropy of its
    texts over that of all different texts: 1 where every page says something else, 0 where all say
    the same.  On a branch of ``least_pages`` or more with an importance under ``least_importance``,
    texts of more than one page go.  On branches of fewer pages, those named like boilerplate go,
    but none of an article.
    """
    texts = blocks.select("host", "page", F.explode(F.filter("blocks", _judged)).alias("b"))
    texts = texts.select("host", "page", F.xxhash64("b.path", "b.doubt").alias("branch"), "b.doubt", _key(F.col("b")).alias("key"))
    texts = texts.distinct().checkpoint()
    counts = texts.groupBy("host", "branch", "doubt", "key").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    tree = counts.groupBy("host", "branch", "doubt").agg(
        total.alias("pages"), F.when(total > 1, entropy / F.log(total)).otherwise(1.0).alias("importance")
    )
    few = F.col("pages") < least_pages
    tree = tree.where(F.when(few, F.col("doubt") == 2).otherwise(F.col("importance") < least_importance))
    gone = merge_join(counts.drop("doubt"), tree.select("host", "branch", few.alias("few")), ["host", "branch"]).where("few or n > 1")
    found = merge_join(texts, gone.select("host", "key"), ["host", "key"])
    return found.groupBy("page").agg(F.collect_set("key").alias("gone")).checkpoint()


def _host():
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``: ``page_id``, ``url`` and ``text``.

    A page's article or main element is its text; on pages without one, all branches count.
    Menus, headers, footers, forms, adverts, comments and the like are left out by their elements and
    names.  Of parts that are only named like boilerplate, and of all text outside an article, what
    the site's style tree shows to be boilerplate is left out too (see :func:`boilerplate`).  An article's
    own names and those of its headers don't count.  White space in a block becomes one space; blocks
    are joined by a line feed.  A NULL or empty page has an empty text; a NULL url belongs to an
    unnamed site.  Rows that repeat a ``page_id`` are each returned.
    """
    checkpoint_root(pages.sparkSession)
    blocks = page_blocks(pages).withColumn("host", _host()).withColumn("page", F.xxhash64("host", "blocks"))
    marked = merge_join(blocks, boilerplate(blocks, least_pages, least_importance), "page", "left")
    gone = F.coalesce("gone", F.array().cast("array<bigint>"))
    left = F.filter("blocks", lambda b: ~b["noise"] & ~(_judged(b) & F.array_contains(gone, _key(b))))
    marked = marked.select("page_id", "url", left.alias("blocks"))
    articles = F.filter("blocks", lambda b: b["article"])
    kept = F.when(F.size(articles) > 0, articles).otherwise(F.col("blocks"))
    return marked.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
