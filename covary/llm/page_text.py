"""Main text of web pages, by deducing the template that pages of one host share.

1. Every page is cut into tokens: its elements, told apart by their path from the root, and its text blocks.  A token's
   occurrence vector says how often it stands in each distinct page of its host; a hash of (page, count), combined by XOR
   over the pages, is equal for equal vectors.  Pages with the same text are copies and count once, so copying a page never makes its
   text a part of the template.  Pages of a host that mark their articles and pages that don't are laid out differently and have a template each.
2. Tokens with equal vectors form a class.  Classes found in most pages make the template.  They nest in one
   another, as a path holds all paths around it, which are at least as frequent.  A class of several texts that come
   with no element is no part of it, but a passage that some pages have in common.
3. What the template leaves open are its slots, and their text is extracted.  On pages with articles, those with text in slots are the
   main slots; an article that only repeats the template is a notice.  On other pages the innermost element that holds nearly all text of
   the slots is the main one.
4. Text of the template inside a main slot, such as headings that every page repeats, belongs to the content and stays; elsewhere it is a
   notice, a menu or a label.

Menus, adverts and the like that go by these names are left out everywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from html import unescape
from itertools import islice
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import flat_text as T
from covary.llm.storage import stored
from covary.llm.url_rules import host_of

#: A class belongs to the template if this share of its distinct pages, and of one more without it, has it.
NOTICE_SUPPORT = 0.8
#: Part of the text of all slots that the main slot holds.
MAIN_SHARE = 0.8

#: Elements without main text.
SKIPPED = frozenset(
    "head nav footer aside form script style noscript template svg annotation annotation-xml button select option textarea iframe object audio video canvas dialog menu".split()
)
#: Class names and ids that mark menus, adverts, notices and reader comments; outside articles also as their first or last part.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments reply replies respond disqus share sharing social "
    "related recommended newsletter subscribe subscription pagination pager toolbar masthead".split()
)
#: Class names and ids of articles that are reader comments.
COMMENT_NAMES = frozenset("comment comments comment-body comment-item reply replies reply-body".split())
#: Parts of class names that only tell how a page is laid out.
LAYOUT_WORDS = frozenset("has no with without is".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br "
    "math semantics annotation annotation-xml mi mo mn ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose maction "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^\"'>]|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?][^>]*>"
    r"|<[/!?a-z][^<>]*\Z",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGITS = re.compile(r"\d+")
_NUMBER = re.compile(r"[-_]?\d+$")


def _kind(name: str, rest: str) -> tuple[str, bool, bool, bool]:
    """Label of an element, whether it has no main text, whether only outside an article, and whether it is an article."""
    attributes = {a.lower(): b or c or d for a, b, c, d in _NAMES.findall(rest)}
    classes, ids = (attributes.get(a, "").lower().split() for a in ("class", "id"))
    label = _DIGITS.sub("#", " ".join([name, *sorted(classes + ids)]))
    role = attributes.get("role", "").lower()
    article = name in ("article", "main") or role == "main"
    if name in INLINE:  # their classes tell how words look
        classes = ids = []
    if name in HEADINGS:  # their ids repeat what they say
        ids = []
    whole = {_NUMBER.sub("", w) for w in classes + ids}
    skipped = name not in ("html", "body") and (
        name in SKIPPED or role in SKIPPED_ROLES or bool(whole & (COMMENT_NAMES if article else SKIPPED_NAMES))
    )
    parts = [p for p in (re.split(r"[-_]+", w) for w in (classes if name == "section" else classes + ids)) if p[0] not in LAYOUT_WORDS]
    ends = {p[0] for p in parts} | {p[-1] for p in parts}
    outside = name == "header" or "header" in ends or (name not in ("html", "body") and not article and bool(ends & SKIPPED_NAMES))
    return label, skipped, outside, article and not skipped


def _below(parent: int, label: str) -> int:
    """Number of a path: its parent's number and its own label."""
    return xxhash.xxh3_64_intdigest(label, parent) >> 1


class Block(NamedTuple):
    """A piece of text without block elements in it, the elements around it (path and number in the page), and the number of its article.

    The number is that of the outermost article around it, or else of the page's main part; None if it is in neither.
    """

    text: str
    around: tuple[tuple[int, int], ...]
    article: int | None

    @property
    def in_article(self) -> bool:
        return self.article is not None

    def token(self) -> int:
        return xxhash.xxh3_64_intdigest(self.text, self.around[-1][0] if self.around else 0) >> 1


def read_page(
    html: str, kind: Callable = _kind, below: Callable = _below
) -> tuple[list[int], list[Block]]:
    """Paths of the elements, and the text blocks, of a page.

    Menus, adverts and other parts without main text are left out.  Unclosed elements end with the element around them.
    """
    elements, blocks, parts = [], [], []
    stack: list[tuple[str, int, bool, tuple[bool, int] | None, int]] = []  # name, path, no main text, its article, where it starts
    last = 0

    def end_block():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(text, tuple((path, number) for _, path, _, _, number in stack), stack[-1][3][1] if stack and stack[-1][3] else None))

    for found in _MARKUP.finditer(html):
        if found.start() > last and not (stack and stack[-1][2]):
            parts.append(html[last : found.start()])
        last = found.end()
        name = found["name"]
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE and not (stack and stack[-1][2]):
            end_block()
        if name == "br":
            parts.append(" ")
        if name in VOID:
            continue
        if found["end"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if name in INLINE and stack[k][0] not in INLINE:
                    break
            continue
        if name not in INLINE:  # a block ends an open paragraph, an item the one before
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == "p" or stack[k][0] == name == "li":
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
        label, skipped, outside, article = kind(name, found["rest"])
        _, above, hidden, inside, _ = stack[-1] if stack else ("", 0, False, None, 0)
        hidden = hidden or skipped or (outside and not inside)
        path = above if name in INLINE else below(above, label)
        if article and not (inside and (inside[0] or name != "article")):  # an article in the main part stands for itself
            inside = name == "article", found.start()
        stack.append((name, path, hidden, inside, found.start()))
        if not hidden and name not in INLINE:
            elements.append(path)
    if not (stack and stack[-1][2]):
        parts.append(html[last:])
    end_block()
    return elements, blocks


def page_reader() -> Callable:
    """``read_page`` for the many pages of one task: it remembers the elements it has seen."""
    return partial(read_page, kind=lru_cache(1 << 14)(_kind), below=lru_cache(1 << 16)(_below))


_TOKENS = "host string, marked boolean, page long, tokens array<struct<token:long,is_text:boolean,n:int>>"


def _marks_articles(blocks: list[Block]) -> bool:
    return any(block.in_article for block in blocks)


def _batches(rows, names: list[str], types: list[pa.DataType], size: int = 500):
    """Record batches of ``size`` rows."""
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)


def _tokens(batches):
    """Tokens of each page with text, with their numbers of occurrences; ``page`` is a hash of its text."""
    item = pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int32())])
    read = page_reader()

    def rows():
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                elements, blocks = read(html.as_py() or "")
                if blocks:
                    counts = Counter((path, False) for path in elements)
                    counts.update((block.token(), True) for block in blocks)
                    counts[0, False] = 1  # the page itself
                    page = xxhash.xxh3_64_intdigest("\n".join(block.text for block in blocks)) >> 1
                    yield host, _marks_articles(blocks), page, [{"token": t, "is_text": is_text, "n": n} for (t, is_text), n in sorted(counts.items())]

    return _batches(rows(), ["host", "marked", "page", "tokens"], [pa.string(), pa.bool_(), pa.int64(), pa.list_(item)])


def _slots(batches):
    """Characters in the slots below each element of the pages without articles, and how deep it lies; path 0 is the page.

    An element with a single block of text, such as a paragraph, is no place for others.
    """
    read = page_reader()

    def rows():
        for batch in batches:
            for host, html, notices in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("notices"), strict=True):
                _, blocks = read(html.as_py() or "")
                if _marks_articles(blocks):
                    continue
                template = frozenset(notices.as_py())
                chars: Counter = Counter()
                held = Counter(element for block in blocks for element in set(block.around))
                for block in blocks:
                    if block.token() not in template:
                        chars[0, 0] += len(block.text)
                        chars.update({(element[0], depth): len(block.text) for depth, element in enumerate(block.around, 1) if held[element] > 1})
                yield from ((host, path, depth, n) for (path, depth), n in chars.items())

    return _batches(rows(), ["host", "path", "depth", "chars"], [pa.string(), pa.int64(), pa.int32(), pa.int64()], 10_000)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per template with text of the hosts of ``pages`` (host, html): host, marked, notices (that text's tokens).

    ``marked`` tells the template of pages with articles from that of the others.
    """
    layout = ["host", "marked"]
    distinct = pages.mapInArrow(_tokens, _TOKENS).groupBy(*layout, "page").agg(F.min("tokens").alias("tokens"))
    vector = F.bit_xor(F.xxhash64("page", "n")).alias("vector")
    tokens = stored(
        distinct.select(*layout, "page", F.inline("tokens")).groupBy(*layout, "token", "is_text").agg(vector, F.count("*").alias("pages")).where("pages > 1"),
        "tokens",
    )
    every = tokens.where("token = 0 and not is_text").select(*layout, F.col("pages").alias("n"))
    common = tokens.join(every, layout).where(F.col("pages") >= NOTICE_SUPPORT * (F.col("n") + 1))
    classes = common.groupBy(*layout, "vector").agg(
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.bool_or(~F.col("is_text")).alias("has_element")
    )
    template = classes.where((F.size("texts") > 0) & (F.col("has_element") | (F.size("texts") == 1)))
    return template.groupBy(*layout).agg(F.flatten(F.collect_list("texts")).alias("notices"))


def main_slots(pages: DataFrame) -> DataFrame:
    """The innermost element that holds nearly all text of the slots of a host's pages without articles: host, main.

    ``pages`` has host, html and the notices of such pages.
    """
    held = pages.mapInArrow(_slots, "host string, path long, depth int, chars long").groupBy("host", "path").agg(F.sum("chars").alias("chars"), F.max("depth").alias("depth"))
    held = stored(held, "slots")
    every = held.where("path = 0").select("host", F.col("chars").alias("all_chars"))
    return held.join(every, "host").where(F.col("chars") >= MAIN_SHARE * F.col("all_chars")).groupBy("host").agg(F.max_by("path", F.struct("depth", "path")).alias("main"))


def main_text(html: str, templates: Mapping[bool, tuple[frozenset[int], int]] = MappingProxyType({}), read: Callable = read_page) -> str:
    """Text blocks of a page's slots and all of its main slots in page order, one a line; of pages with articles the main slots alone.

    ``templates`` has the notices and the main slot of pages with articles (True) and without (False).  A main slot of 0 is the whole page.
    A page whose articles all repeat the template keeps them.
    """
    _, blocks = read(html)
    marked = _marks_articles(blocks)
    notices, main = templates.get(marked, (frozenset(), 0))
    own = [block.token() not in notices for block in blocks]
    if marked:
        slots = {block.article for block, differs in zip(blocks, own, strict=True) if differs}
        found = [block for block in blocks if block.in_article]
        return "\n".join(block.text for block in [b for b in found if b.article in slots] or found)
    if not main:
        return "\n".join(block.text for block in blocks)
    slots = {element for block, differs in zip(blocks, own, strict=True) if differs for element in block.around if element[0] == main}
    return "\n".join(block.text for block, differs in zip(blocks, own, strict=True) if differs or not slots.isdisjoint(block.around))


def _extract(batches):
    read = page_reader()
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("html", "templates"))
        texts = [
            main_text(html or "", {marked: (frozenset(t["notices"]), t["main"] or 0) for marked, t in templates or ()}, read)
            for html, templates in zip(*columns, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_page_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by line breaks.  Pages
    without an address share one host.  Null or empty html gives an empty text; pages of any length are read whole; repeated pages give repeated rows; an empty
    table gives none.
    """
    T.limit_batches(pages.sparkSession)
    narrow = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("string").alias("html"), host_of(F.col("url")).alias("host")
    )
    templates = stored(deduce_templates(narrow.select("host", "html")), "templates")
    others = templates.where("not marked").select("host", "notices")
    slots = main_slots(narrow.join(others, "host").select("host", "html", "notices"))  # only where the template has text
    of_host = F.map_from_entries(F.collect_list(F.struct("marked", F.struct("notices", "main"))))
    known = stored(templates.join(slots, "host", "left").groupBy("host").agg(of_host.alias("templates")), "templates")
    return (
        narrow.join(known.withColumnRenamed("host", "of"), F.col("host") == F.col("of"), "left")
        .select("page_id", "url", "html", "templates")
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
    )


def run_extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_page_text(spark.read.parquet(f"{folder}/pages.parquet"))
