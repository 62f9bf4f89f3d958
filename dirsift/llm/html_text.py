"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page is one line.  The lengths of
neighbouring lines are summed over a sliding window; running text stands out as
a surge of that sum and ends where it dives.  The stretches between such points
that belong to the article are joined, with what stands between them, and
extended to the element that holds them; text directly in the body is cut at
the first surge and the last dive.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|textarea|title|noscript|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
                   r"|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>",
                   re.DOTALL | re.IGNORECASE)
SPACES = re.compile(r"\s+")
#: Elements that run on within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not part of an article, unless they enclose it.
ASIDE = set("nav footer aside form head button select menu dialog".split())
NAMES = re.compile(r"""(?<!\S)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Classes, ids and roles of menus, notices, adverts, comments and the like.
MARKED = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
             "masthead menu nav navbar navigation newsletter notice popup promo promoted related respond share sharing sidebar social "
             "sponsored subscribe toolbar widget".split())
#: Words that such names are joined with; "has-sidebar" or "no-comments" name a layout instead.
JOINED = set("area bar body box buttons items links list main posts reader site slot top unit user".split())
#: Elements that can hold a whole article.
HOLDERS = set("article main section div td".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Running text, even where it is short.
PROSE = HEADINGS | {"p", "blockquote", "pre"}
WINDOW, SURGE = 3, 60


class Line(NamedTuple):
    text: str
    block: str  # tag of the block
    holders: tuple[int, ...]  # numbers of the holders around it, outermost first
    asides: tuple[int, ...]  # numbers of the elements around it that look like no part of an article


class Page(NamedTuple):
    lines: list[Line]
    articles: dict[int, str]  # tags of the article and main elements
    wrappers: set[int]  # asides that may enclose the article: forms, and those around the only article elements
    named: set[int]  # asides by their name alone


@lru_cache(4096)
def is_marked(attrs: str) -> bool:
    """Whether a whole class, id or role names something beside the article."""
    for found in NAMES.finditer(attrs):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words & MARKED and words <= MARKED | JOINED:
                return True
    return False


def read_page(html: str) -> Page:
    """The text of each block of a page, and the elements around it."""
    lines: list[Line] = []
    open_: list[tuple[str, int, bool, bool]] = []  # tag, number, whether it is an aside, whether inline text is left out
    run: list[str] = []
    articles: dict[int, str] = {}
    forms, around_articles, named = set(), set(), set()
    at = number = hidden = 0
    block, free = "", False

    def close_line() -> None:
        text = SPACES.sub(" ", unescape("".join(run))).strip()
        if text:
            lines.append(Line(text, block, tuple(n for t, n, _, _ in open_ if t in HOLDERS), tuple(n for _, n, aside, _ in open_ if aside)))
        run.clear()

    for token in TOKEN.finditer(html):
        if not hidden:
            run.append(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE and not token["end"] and not is_marked(token["attrs"]):
            continue
        if token["end"]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if tag not in INLINE:
                close_line()
                block = ""
            if depth is not None:
                hidden -= sum(out for _, _, _, out in open_[depth:])
                del open_[depth:]
            continue
        if tag not in INLINE:
            close_line()
            closed = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] in ("p", "li", "ul", "ol")), None)
            if closed is not None and (open_[closed][0] == "p" or open_[closed][0] == tag == "li"):
                hidden -= sum(out for _, _, _, out in open_[closed:])
                del open_[closed:]  # a new block ends a paragraph, a new item the one before
        if tag in VOID:
            continue
        if tag not in INLINE:
            block = tag
        marked = is_marked(token["attrs"])
        if tag in ("html", "body") or tag in ("p", "li") and not marked:
            continue
        number += 1
        if tag in ("article", "main"):
            articles[number] = tag
            if not marked:
                asides = {n for _, n, aside, _ in open_ if aside}
                free = free or asides <= forms
                around_articles |= asides
            marked = False
        elif tag == "header":
            marked = marked or not any(t in ("article", "main") for t, _, _, _ in open_)
        inline = tag in INLINE
        if tag == "form":
            forms.add(number)
        elif marked and tag not in ASIDE:
            named.add(number)
        open_.append((tag, number, not inline and (marked or tag in ASIDE), inline))
        hidden += inline
    if not hidden:
        run.append(html[at:])
    close_line()
    return Page(lines, articles, forms if free else forms | around_articles, named)


def text_stretches(lines: list[Line]) -> list[tuple[int, int]]:
    """First and last line (exclusive) of every stretch of text between a surge and a dive.

    The sum over a window of lines rises above the surge where running text begins
    and falls to half of it or the end where it is over.
    """
    lengths = [len(line.text) for line in lines]
    found, start = [], None
    for i in range(len(lengths) + 1):
        size = sum(lengths[i:i + WINDOW])
        if start is None and size > SURGE:
            start = i
        elif start is not None and (i == len(lengths) or size <= SURGE // 2):
            found.append((start, i))
            start = None
    return found


def text_size(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def without_asides(page: Page) -> list[Line]:
    """The lines outside menus, notices and the like; an aside that encloses the main surge of text is none."""
    for allowed in (page.wrappers, page.wrappers | page.named):
        lines = [line for line in page.lines if allowed.issuperset(line.asides)]
        if allowed != page.wrappers and any(n in page.articles for line in lines if not line.asides for n in line.holders):
            break  # the article is short
        stretches = [lines[start:end] for start, end in text_stretches(lines)]
        if stretches:
            surge = max(stretches, key=text_size)
            kept = {n for n in {n for line in surge for n in line.asides}
                    if 2 * text_size([line for line in surge if n in line.asides]) > text_size(surge)}
            return [line for line in page.lines if kept.issuperset(line.asides)]
    return [line for line in page.lines if not line.asides]


def common_holders(lines: list[Line]) -> tuple[int, ...]:
    around = lines[0].holders
    for line in lines:
        around = tuple(a for a, b in zip(around, line.holders, strict=False) if a == b)
    return around


def article_lines(lines: list[Line], articles: dict[int, str]) -> list[Line]:
    """The lines of the article among those of a page."""
    stretches = text_stretches(lines)
    if not stretches:
        return lines
    first, last = max(stretches, key=lambda s: text_size(lines[s[0]:s[1]]))
    surge = lines[first:last]
    size = text_size(surge)
    for root in sorted({n for line in surge for n in line.holders if n in articles}):
        if 2 * text_size([line for line in surge if root in line.holders]) > size:
            around = common_holders([line for start, end in stretches for line in lines[start:end] if root in line.holders])
            whole = next((n for n in around if articles.get(n) == "article"), root)
            return [line for line in lines if whole in line.holders]

    def long_lines(start: int, end: int) -> list[int]:
        return [i for i in range(start, end) if len(lines[i].text) > SURGE // 2] or list(range(start, end))

    def holders_of(start: int, end: int) -> tuple[int, ...]:
        return common_holders([lines[i] for i in long_lines(start, end)])

    own = holders_of(first, last)
    joined = [s for s in stretches if own and holders_of(*s)[:len(own)] == own or 10 * text_size(lines[s[0]:s[1]]) >= size
              or any(line.block in HEADINGS for line in lines[s[0]:s[1]])]
    start, end = long_lines(*joined[0])[0], joined[-1][1]
    if around := holders_of(*joined[0]):
        start = next(i for i, line in enumerate(lines) if line.holders[:len(around)] == around)
    else:
        while start and lines[start - 1].block in PROSE:
            start -= 1
    if around := holders_of(*joined[-1]):
        end = 1 + max(i for i, line in enumerate(lines) if line.holders[:len(around)] == around)
    else:
        while end < len(lines) and lines[end].block in PROSE:
            end += 1
    return lines[start:end]


def main_text(html: str) -> str:
    """The article of a page, one block a line; empty if the page has no text."""
    page = read_page(html)
    return "\n".join(line.text for line in article_lines(without_asides(page), page.articles))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the html of every page by ``text``, its main text, and ``n_chars``.

    Null and empty pages have an empty text.  All other columns and all rows stay;
    columns named ``text`` or ``n_chars`` are replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    rows = pages.select(F.struct(*others).alias("rest"), F.col(html_col).alias("html"))
    done = rows.mapInArrow(run, T.StructType([rows.schema["rest"], T.StructField("text", T.StringType())]))
    return done.select("rest.*", "text", F.length("text").cast("long").alias("n_chars"))
