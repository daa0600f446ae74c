"""Main text of web pages, by deducing the template that pages of a host share.

A page is read as tokens: its markup elements, each under the path of elements
around it, and its blocks of text.  A token's occurrence vector counts it on every
page of the host.  Tokens with the same vector form an equivalence class.  A class
is valid when it is on most pages of the host and holds markup.  Valid classes nest
into a template: an element's path leads through elements that are on at least as
many pages, so the classes of these are valid too.  Text in a valid class belongs to
the template.  What a page has between the template's tokens are its slots, and its
text is that of the slots outside menus, headers, footers, sidebars, notices,
adverts, forms and comments.

Only different articles tell a template from a text that is merely repeated, so of
copies and near copies on a host one page is counted.  Near copies agree in most of
their minimum hashes of word sequences.  They are found by meeting the first page that
has a band of these hashes in common, so the pages of a group are never paired.

Vectors are compared by a sum of hashes that tasks add up in parts, so the pages
of a host are never brought together.

Defined results: a null or empty page has an empty text; a page without a host
belongs to the host ''; hosts with few different articles have no template, and their
slots are chosen by markup alone; pages that differ in a small part of their text only
are one article, whatever their addresses; repeated rows are extracted once each.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import columns_of, stored

#: A host needs this many different articles before its template is deduced.
TEMPLATE_PAGES = 5
#: Share of a host's different articles that a valid class is on.
TEMPLATE_SHARE = 0.9

#: Near copies are compared by sequences of so many words.
SHINGLE_WORDS = 4
#: Pages are compared if one of so many bands of minimum hashes is equal, each of so many hashes.
BANDS, BAND_HASHES = 12, 3
#: Near copies differ in at most so many of the 64 last bits of their minimum hashes; with 80 % equal sequences it is about 6.
COPY_BITS = 12
_FACTORS = np.random.default_rng(7).integers(1 << 32, size=(64, 1), dtype=np.uint32) | np.uint32(1)

#: Templates are broadcast up to so many hosts and keys, so that pages stay where they are; beyond, both are shuffled.
BROADCAST_KEYS = 1_000_000

#: Elements whose content is never text of the page.
RAW = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that hold something else than the article, and names in classes, ids and roles that say so.
ASIDE_ELEMENTS = frozenset("head nav footer aside form button select dialog menu".split())
_ASIDE = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disclaimer|disqus|footer|menu|modal|nav|navbar|"
    "navigation|newsletter|notices?|pagination|popup|promo|related|replies|share|sharing|sidebar|signup|social|"
    "sponsor(?:ed)?|subscribe|toolbar|widgets?"
)
_PLACE = "site|global|main|primary|secondary|top|bottom"
_PART = (
    "area|bar|box|buttons?|consent|container|content|form|icons?|inner|items?|links?|list|posts?|section|slot|thread|"
    "wrap(?:per)?"
)


def _whole_names(words: str) -> re.Pattern:
    """Names made of ``words``, also with a place before them or a part after them, as in site-footer or ad-slot."""
    return re.compile(rf"(?<!\S)(?:(?:{_PLACE})[_-]+)?(?:{words})(?:[_-]+(?:{words}|{_PART}|{_PLACE}))*(?!\S)", re.I)


#: A header within an article is the article's own.
ASIDE_NAMES, ASIDE_NAMES_IN_ARTICLE = _whole_names(f"{_ASIDE}|header|masthead"), _whole_names(_ASIDE)
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that may be left open: the next one of the same kind ends them, unless it lies in a container of theirs.
LEFT_OPEN = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("ul ol dl table div article section main blockquote".split())
#: Elements at the end of a path that tell tokens apart.
PATH_ELEMENTS = 12


class Token(NamedTuple):
    """An element, with an empty text, or a block of text under the path of elements around it."""

    path: str
    text: str
    aside: bool
    in_article: bool

    @property
    def key(self) -> int:
        """A hash of path and text, as a signed number."""
        return xxhash.xxh64_intdigest(f"{self.path}\t{self.text}") - (1 << 63)


@dataclass(slots=True, eq=False)
class _Open:
    """An element, what its markup says of it, and whether it must hold text of the page all the same."""

    element: str
    label: str
    around: _Open | None = None
    aside: bool = False
    in_article: bool = False
    holds_text: bool = False


def _keep_around(inner: _Open) -> None:
    """Note for all elements around ``inner`` that they hold text of the page."""
    around = inner.around
    while around and not around.holds_text:
        around.holds_text = True
        around = around.around


def _outside_asides(inner: _Open | None) -> bool:
    while inner and (inner.holds_text or not inner.aside):
        inner = inner.around
    return inner is None


def _ended_by(path: list[_Open], element: str) -> int:
    """How many open elements stay open when ``element`` starts."""
    for i in range(len(path) - 1, -1, -1):
        if path[i].element == element:
            return i
        if path[i].element in CONTAINERS:
            break
    return len(path)


def page_tokens(page: str | None) -> list[Token]:
    """The tokens of a page in order.

    Elements around the body or main element are no asides, whatever they are called.  Articles in asides are comments
    or teasers if the page has another article or a main element.  If not, the elements around them are no asides
    either, and the text beside these articles is kept too.
    """
    page, at = page or "", 0
    path, parts, found = [_Open("", "")], [], []
    opened, articles = path[:], []

    def add(text: str) -> None:
        found.append(("/".join(o.label for o in path[-PATH_ELEMENTS:]), text, path[-1]))

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            add(text)

    for m in _TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        closing, element = m[2], (m[3] or "").lower()
        if not element or element in INLINE:
            parts.append(" " if element == "br" else "")
            continue
        end_block()
        if closing:
            same = [i for i in range(len(path) - 1, 0, -1) if path[i].element == element][:1]
            del path[same[0] if same else len(path) :]
            continue
        if element in LEFT_OPEN:
            del path[_ended_by(path, element) :]
        if element in VOID:
            continue
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(m[4]))
        around = path[-1]
        new = _Open(element, f"{element}.{names}" if names else element, around, in_article=around.in_article)
        if element in ("html", "body", "main"):
            _keep_around(new)
        elif element != "article" or any(o.element == "article" for o in path):
            called = (ASIDE_NAMES_IN_ARTICLE if around.in_article else ASIDE_NAMES).search(names)
            new.aside = element in ASIDE_ELEMENTS or element == "header" and not around.in_article or bool(called)
        if element in ("article", "main"):
            new.in_article = True
            articles.append(new)
        path.append(new)
        opened.append(new)
        add("")
    parts.append(page[at:])
    end_block()
    only_in_asides = not any(map(_outside_asides, articles))
    if only_in_asides:
        for article in articles:
            _keep_around(article)
    for o in opened[1:]:
        o.aside = o.around.aside or o.aside and not o.holds_text
    return [Token(where, text, o.aside, o.in_article and not only_in_asides) for where, text, o in found]


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def main_slots(tokens: list[Token], template: set[int]) -> list[str]:
    """The texts in a page's slots; within its article, where it has one."""
    slots = [t for t in tokens if t.text and not t.aside and t.key not in template]
    if any(t.in_article for t in slots):
        slots = [t for t in slots if t.in_article]
    return [t.text for t in slots]


def sketch(text: str) -> tuple[int, np.ndarray]:
    """The last bits of a text's 64 minimum hashes, as a signed number, and its bands."""
    words = np.fromiter(map(zlib.crc32, text.lower().encode().split() or [b""]), np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for part in range(min(SHINGLE_WORDS, len(words))):
        shingles = (shingles ^ words[part : part + n]) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(32)
    shingles, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(64, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, n, 1 << 12):
        least = np.minimum(least, (shingles[at : at + (1 << 12)] * _FACTORS).min(axis=1))
    mixed = (least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    bits = np.packbits((mixed >> np.uint32(31)).astype(np.uint8)).view(np.int64)[0]
    bands = least[: BANDS * BAND_HASHES].reshape(BANDS, BAND_HASHES)
    return int(bits), np.array([xxhash.xxh64_intdigest(b.tobytes(), i) for i, b in enumerate(bands)], np.uint64).view(np.int64)


def different_articles(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``host, page, row, bits, bands``) without those that nearly copy an earlier one of their host."""
    banded = pages.select("page", "row", "bits", F.explode("bands").alias("band"), "host").select(
        F.xxhash64("host", "band").alias("band"), F.struct("page", "row", "bits").alias("capture")
    )
    shared = banded.groupBy("band").agg(F.min("capture").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = stored(shared.select("band", "first"), "page-bands")
    if shared.count() <= BROADCAST_KEYS:
        shared = F.broadcast(shared)
    near = F.bit_count(F.col("capture.bits").bitwiseXOR(F.col("first.bits"))) <= COPY_BITS
    copies = banded.join(shared, "band").where((F.col("first.row") != F.col("capture.row")) & near)
    return pages.join(copies.select("capture.row").distinct(), "row", "left_anti")


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: keys of the texts in valid classes of each host of ``pages`` (``page_id, host, html``)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                out = []
                for page, host, source in rows.iloc[at : at + 500].itertuples(index=False):
                    tokens = page_tokens(source)
                    counts = Counter((t.key, t.text == "") for t in tokens if not t.aside)
                    keys, elements = zip(*counts) if counts else ((), ())
                    out.append((host, page, *sketch(" ".join(main_slots(tokens, set()))), keys, elements, list(counts.values())))
                yield pd.DataFrame(out, columns=["host", "page", "bits", "bands", "token", "element", "n"])

    numbered = pages.select(F.xxhash64("page_id", "html").alias("page"), "host", "html")
    captures = stored(
        numbered.mapInPandas(
            read,
            "host STRING, page LONG, bits LONG, bands ARRAY<LONG>, token ARRAY<LONG>, element ARRAY<BOOLEAN>, n ARRAY<INT>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "page-tokens",
    )
    articles = stored(different_articles(captures).select("host", "row", "page", "token", "element", "n"), "articles")
    tokens = articles.select("host", "page", F.inline(F.arrays_zip("token", "element", "n")))
    vectors = tokens.groupBy("host", "token", "element").agg(
        F.expr("bit_xor(xxhash64(page, n))").alias("vector"), F.count("*").alias("on_pages")
    )
    hosts = articles.groupBy("host").agg(F.count("*").alias("n_pages")).where(F.col("n_pages") >= TEMPLATE_PAGES)
    frequent = vectors.join(hosts, "host").where(F.col("on_pages") >= TEMPLATE_SHARE * F.col("n_pages"))
    classes = frequent.groupBy("host", "vector").agg(
        F.count_if("element").alias("elements"), F.collect_list(F.when(~F.col("element"), F.col("token"))).alias("texts")
    )
    valid = classes.where((F.col("elements") > 0) & (F.size("texts") > 0))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def main_text(page: str | None, template: set[int]) -> str:
    """The text in a page's slots, one line for each block; within its article, where it has one."""
    return "\n".join(main_slots(page_tokens(page), template))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``)."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            templates = (set() if t is None else set(t) for t in rows["template"])
            yield rows[["page_id", "url"]].assign(text=list(map(main_text, rows["html"], templates)))

    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = stored(host_templates(pages), "templates")
    size = templates.agg(F.count("*") + F.coalesce(F.sum(F.size("template")), F.lit(0))).first()[0]
    return (
        pages.join(F.broadcast(templates) if size <= BROADCAST_KEYS else templates, "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInPandas(extract, "page_id LONG, url STRING, text STRING")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_text(columns_of(spark, folder, "pages", "page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
