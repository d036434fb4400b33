"""Taking the main text out of web pages.

Menus, sidebars, forms, adverts and the like go by their markup. Every page is
then compared with the pages whose addresses are nearest to its own on the same
host: their lines are aligned by their longest common subsequence, and what
they share belongs to the site, not to the page. A marked article keeps what it
shares, since articles quote and repeat each other. Only lines that open or
close it go, if all neighbours with other articles have the same ones there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.tables import staged
from hostlens.llm.words import EXACT, range_hashes
from hostlens.operators.ranking import global_row_number

#: Up to so many marked lines are sent to all executors (4 bytes each); beyond it, they are joined by a shuffle.
BROADCAST_LINES = 1_000_000

#: Pages with more pairs of lines than this are aligned in halves, to keep the memory small (32 MB).
ALIGNED_BITS = 1 << 28

#: Elements that never hold text of the article.
ASIDE = set("head nav footer aside form button select dialog menu noscript template object svg canvas audio video".split())
#: Elements that end no later than what holds them, but may lack an end tag of their own.
OPEN_ENDED = set("p li dd dt option".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that stand for white space.
GAPS = {"br", "td", "th", "img", "wbr"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end whatever still stands open inside them.
HOLDERS = ((BLOCKS | ASIDE) - OPEN_ENDED) | {"html", "td", "th"}
#: Elements that hold no paragraphs, so that one ends them if nothing else does.
MENUS = {"nav", "menu", "button"}
#: Elements that begin the article, whatever was left open before.
STARTS = {"article", "main", "h1"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Classes of an <article> that is a reader's comment.
COMMENTS = {"comment", "comments", "comment-body"}
#: Words in a class, an id or a role that mark something beside the article; inside an article, only as the whole name.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe|xmp)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_END = re.compile(r"</([a-z][^\s/>]*)", re.IGNORECASE)
_FORM_END = re.compile(r"</form\b", re.IGNORECASE)
_START = re.compile(r"<(?:article|main|h1)\b", re.IGNORECASE)
_PURPOSE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes.strip() or name in ("html", "body", "main"):
        return False
    named = [(kind.lower(), "".join(found)) for kind, *found in _PURPOSE.findall(attributes)]
    if name == "article":
        return any(kind == "class" and COMMENTS & set(value.lower().split()) for kind, value in named)
    if _HIDDEN.search(attributes):
        return True
    if name in HEADINGS or (name == "section" and in_article):
        named = [(kind, value) for kind, value in named if kind != "id"]  # such ids name what the text is about
    text = " ".join(value for _, value in named)
    if in_article or name in HEADINGS:
        return bool(ASIDE_WORDS & set(text.lower().split()))
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", text).lower()))
    return bool(words & ASIDE_WORDS) or "header" in words


class _Ahead:
    """What still follows in a page, looked up when an element begins."""

    def __init__(self, html: str):
        self.last_end = {m[1].lower(): m.start() for m in _END.finditer(html)}
        self.form_ends = [m.start() for m in _FORM_END.finditer(html)]
        self.starts = [m.start() for m in _START.finditer(html)]

    def closes(self, name: str, at: int) -> bool:
        return self.last_end.get(name, -1) >= at

    def form_holds_article(self, at: int) -> bool:
        """Whether an article begins before the form at that place ends."""
        end, start = bisect_right(self.form_ends, at), bisect_right(self.starts, at)
        return start < len(self.starts) and (end == len(self.form_ends) or self.starts[start] < self.form_ends[end])


def text_lines(html: str) -> list[tuple[str, bool]]:
    """The blocks of text of a page, each with whether it stands in a marked article.

    Character references are decoded, and white space inside a block becomes
    one space. Blocks of menus, adverts and the like are left out. One that is
    never closed ends with the element that holds it, or where the article
    begins. A form around an article, or around all text, is read.
    """
    return _read_lines(html, False) or (_read_lines(html, True) if _FORM_END.search(html) else [])


def _read_lines(html: str, forms: bool) -> list[tuple[str, bool]]:
    lines: list[tuple[str, bool]] = []
    held: list[str] = []
    ahead = _Ahead(html)
    holders: list[str] = []
    opened: Counter = Counter()
    articles, at = 0, 0
    # The element that is left out, how many of its name are open, the number of holders around it, and if it has an end tag.
    aside, depth, around, closed = None, 0, 0, True

    def close() -> None:
        if held and (line := " ".join(unescape("".join(held)).split())):
            lines.append((line, articles > 0))
        held.clear()

    for tag in _TAG.finditer(html):
        if aside is None and tag.start() > at:
            held.append(html[at : tag.start()])
        at = tag.end()
        if tag[3] is None:
            continue
        ends, name = bool(tag[2]), tag[3].lower()
        if aside is not None:
            depth += (name == aside) * (-1 if ends else 1)
            over = not ends and (name == "main" or (name in STARTS and not closed))
            over = over or (name == "p" and aside in MENUS and not closed)
            # Such elements end where the next block begins.
            over = over or (aside in ("p", "li") and name in BLOCKS and not (ends and name == aside))
            if over:
                aside = None
            elif depth == 0:
                aside = None
                if name in HOLDERS:
                    _leave(holders, opened, name)
                continue
        if name in HOLDERS:
            if not ends:
                holders.append(name)
                opened[name] += 1
            elif opened[name]:
                _leave(holders, opened, name)
        if aside is not None:
            if len(holders) >= around:
                continue
            aside = None
        if name in BLOCKS:
            close()
        elif name in GAPS:
            held.append(" ")
        read = name == "form" and (forms or ahead.form_holds_article(tag.start()))
        if not ends and name not in VOID and not read and _is_aside(name, tag[4], articles > 0):
            close()
            aside, depth, around, closed = name, 1, len(holders), ahead.closes(name, at)
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if ends else 1))
    if aside is None:
        held.append(html[at:])
    close()
    return lines


def _leave(holders: list[str], opened: Counter, name: str) -> None:
    """End the innermost open element of that name and all inside it."""
    while opened[name]:
        left = holders.pop()
        opened[left] -= 1
        if left == name:
            return


def own_text(lines: list[tuple[str, bool]], shared: list[int], opening: int = 0, closing: int = 0) -> list[str]:
    """The lines of `text_lines` that belong to the page.

    `shared` has the places of lines that belong to the site. Of the lines in
    marked articles, the first `opening` and the last `closing` do so too. A
    marked article stands for the page if it holds at least half of what is
    left; a smaller one is a teaser or the like, and all lines stay.
    """
    places = [i for i, (_, inside) in enumerate(lines) if inside]
    gone = {*shared, *places[:opening], *places[max(0, len(places) - closing) :]}
    left = [line for i, line in enumerate(lines) if i not in gone]
    marked = sum(len(line) for line, inside in left if inside)
    only_marked = 2 * marked >= sum(len(line) for line, _ in left)
    return [line for line, inside in left if inside or not (marked and only_marked)]


def common_lines(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Places in `own` of a longest common subsequence with `other`."""
    places = np.flatnonzero(np.isin(own, other))
    return places[_aligned(own[places].tolist(), other[np.isin(other, own)].tolist())]


def _columns(own: list[int], other: list[int]) -> Iterator[int]:
    """For each beginning of `own`, a number whose zero bits are where its alignment with `other` grows by a line."""
    bits: dict[int, int] = {}
    for j, line in enumerate(other):
        bits[line] = bits.get(line, 0) | 1 << j
    every = (1 << len(other)) - 1
    grown = every
    for line in own:
        met = grown & bits.get(line, 0)
        grown = ((grown + met) | (grown - met)) & every
        yield grown


def _aligned(own: list[int], other: list[int]) -> list[int]:
    if not own or not other:
        return []
    if len(own) > 1 and len(own) * len(other) > ALIGNED_BITS:
        half = len(own) // 2
        before, after = _lengths(own[:half], other), _lengths(own[:half - 1 : -1], other[::-1])[::-1]
        cut = int(np.argmax(before + after))
        return _aligned(own[:half], other[:cut]) + [half + i for i in _aligned(own[half:], other[cut:])]
    columns, found = list(_columns(own, other)), []
    i, j = len(own) - 1, len(other) - 1
    while i >= 0 and j >= 0:
        if columns[i] >> j & 1:
            j -= 1
        elif i and not columns[i - 1] >> j & 1:
            i -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]


def _lengths(own: list[int], other: list[int]) -> np.ndarray:
    """How many lines `own` has in common with each beginning of `other`."""
    for last in _columns(own, other):
        pass
    raw = np.frombuffer(last.to_bytes(len(other) // 8 + 1, "little"), np.uint8)
    return np.cumsum(np.append(0, 1 - np.unpackbits(raw, bitorder="little")[: len(other)].astype(np.int64)))


def _same_beginning(own: np.ndarray, other: np.ndarray) -> int:
    n = min(len(own), len(other))
    return int(np.argmin(np.append(own[:n] == other[:n], False)))


def _hashes(lines: list[str]) -> np.ndarray:
    parts = [line.encode("utf-8", "replace") for line in lines]
    ends = np.cumsum([0, *map(len, parts)])
    return range_hashes(np.frombuffer(b"".join(parts), np.uint8), ends[:-1], ends[1:], EXACT).view(np.int64)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages that have text, the hashes of its lines and the lengths of those in a marked article (0 for others)."""
    for batch in batches:
        keys, hashes, sizes = [], [], []
        for key, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if lines := text_lines(html.as_py()):
                keys.append(key)
                hashes.append(_hashes([line for line, _ in lines]))
                sizes.append([len(line) * inside for line, inside in lines])
        yield pa.RecordBatch.from_pydict(
            {"key": pa.array(keys, pa.int64()), "lines": pa.array(hashes, pa.list_(pa.int64())), "sizes": pa.array(sizes, pa.list_(pa.int32()))}
        )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines outside articles that two pages share, and how many lines open and close both articles.

    Articles that share half of their text or more are versions of one, so
    their lines say nothing about the site: opening and closing are null.
    """
    for batch in batches:
        found, opening, closing = [], [], []
        for row in zip(*(batch.column(c) for c in ("lines", "sizes", "other", "other_sizes")), strict=True):
            own, sizes, other, other_sizes = (cell.values.to_numpy() for cell in row)
            common = common_lines(own, other)
            found.append(common[sizes[common] == 0].astype(np.int32))
            own, other = own[sizes > 0], other[other_sizes > 0]
            differ = len(own) and len(other) and 2 * sizes[common].sum() < min(sizes.sum(), other_sizes.sum())
            opening.append(_same_beginning(own, other) if differ else None)
            closing.append(_same_beginning(own[::-1], other[::-1]) if differ else None)
        yield pa.RecordBatch.from_pydict(
            {
                "page": batch.column("page"),
                "shared": pa.array(found, pa.list_(pa.int32())),
                "opening": pa.array(opening, pa.int32()),
                "closing": pa.array(closing, pa.int32()),
            }
        )


def site_lines(pages: DataFrame) -> DataFrame:
    """Which lines of pages belong to their site.

    `pages` has key, url and html. Neighbours are the two pages before and the
    two after in the order of host and path; pages of a host with the same
    lines count once, so copies of a text don't delete each other. Returns key,
    shared (places of lines outside articles that a neighbour has too), and
    opening and closing: how many lines at the beginning and the end of the
    article all neighbours with other articles have there, if there are two.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[^/?#]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:(?:[^/?#]*:)?//[^/?#]*)?([^?#]*)", 1)
    hashed = pages.select("key", "html").mapInArrow(_line_hashes, "key long, lines array<long>, sizes array<int>")
    addresses = pages.select("key", host.alias("host"), path.alias("path"))
    named = addresses.join(staged(hashed, "page_lines"), "key").withColumn("page", F.xxhash64("host", "lines"))
    named = staged(named, "named_pages")
    content = [F.any_value("lines").alias("lines"), F.max("sizes").alias("sizes")]
    distinct = named.groupBy("page").agg(F.min("host").alias("host"), F.min("path").alias("path"), *content)
    placed = staged(global_row_number(distinct, [F.col("host"), F.col("path"), F.col("page")], "place"), "placed_pages")
    pairs = None
    for step in (-2, -1, 1, 2):
        theirs = [F.col("lines").alias("other"), F.col("sizes").alias("other_sizes")]
        other = placed.select((F.col("place") + step).alias("place"), "host", *theirs)
        side = placed.join(other, ["place", "host"]).select("page", "lines", "sizes", "other", "other_sizes")
        pairs = side if pairs is None else pairs.unionByName(side)
    found = pairs.mapInArrow(_shared, "page long, shared array<int>, opening int, closing int")
    edges = [F.when(F.count(c) > 1, F.min(c)).otherwise(0).alias(c) for c in ("opening", "closing")]
    by_page = found.groupBy("page").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"), *edges)
    by_page = by_page.where((F.size("shared") > 0) | (F.col("opening") + F.col("closing") > 0))
    return named.select("key", "page").dropDuplicates(["key"]).join(by_page, "page").select("key", "shared", "opening", "closing")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        site = (batch.column(c).to_pylist() for c in ("shared", "opening", "closing"))
        for html, shared, opening, closing in zip(batch.column("html"), *site, strict=True):
            texts.append("\n\n".join(own_text(text_lines(html.as_py()), shared or [], opening or 0, closing or 0)))
        yield pa.RecordBatch.from_pydict(
            {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}
        )


def _key() -> Column:
    return F.xxhash64("url", "html")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of (page_id, url, html): page_id, url and text.

    Blocks of text are joined by an empty line. A null or empty html gives an
    empty text, and a page without neighbours on its host keeps all its lines.
    Pages with a null url count as one host. Repeated rows are each answered.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("key", _key())
    shared = staged(site_lines(keyed), "site_lines")
    lines = shared.agg(F.sum(F.size("shared") + 4)).first()[0] or 0
    joined = keyed.join(F.broadcast(shared) if lines <= BROADCAST_LINES else shared, "key", "left")
    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"
    return joined.select("page_id", "url", "html", "shared", "opening", "closing").mapInArrow(_texts, schema)
