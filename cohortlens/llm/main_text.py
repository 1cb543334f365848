"""Extracts the main text of web pages with the help of the other pages of their site.

A page is read as a tree of containers. Containers that say what they are (navigation, adverts, forms,
comments and so on) are left out. The pages of a host are merged into one style tree, in which each
container has an importance: how much its content and its layout differ between pages. What looks and
reads the same everywhere is part of the site, not of a page, and is removed from each page. Containers inside
a page's article are judged, too, but copies of an article count once, so copied articles stay whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

#: Different pages that a host needs before its style tree counts, and the least importance that stays.
LEAST_PAGES, LEAST_IMPORTANCE = 10, 0.3
#: Quotes count only after an equals sign; a stray one is part of the tag.
_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')|[="'])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>"
    rf"|<(script|style|noscript|template|textarea|select|svg|title|iframe|object)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>",
    re.S | re.I,
)
_MARK = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_NOISE = set("nav footer aside form button menu dialog head label fieldset".split())
_MAIN = {"article", "main"}
_NOISE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertis\w+|adsense|banner|sponsor\w*|promo\w*|sidebar|side|menu|nav\w*|breadcrumbs?|footer|header|masthead"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|subscription|share|sharing|social|related|recommend\w*"
    r"|comments?|disqus|replies|respond|reviews|login|signup|search|widget|toolbar|pagination|pager|skip|complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.I,
)
#: An article's own header holds its title.
_HEADER_WORDS = re.compile(r"(?:^|(?<=[\s_-]))(?:header|masthead)(?=$|[\s_-])", re.I)
_COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies)|review|teaser|related|promo|ads?)(?:$|[\s_-])", re.I)


def _marks(attributes: str) -> tuple[str, bool]:
    """Class, id and role as one text, and whether the element is hidden."""
    names, hidden = [], False
    for name, value in _MARK.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            names.append(value)
        else:
            hidden |= name == "hidden" or (name == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", "").lower()
    return " ".join(names), hidden


def read_page(html: str | None) -> list[tuple[str, str, bool]]:
    """Blocks ``(text, path, in_article)`` in page order, without containers that are noise by their own words.

    Unclosed and stray tags are allowed: an end tag closes all that is open inside it, or nothing.
    """
    blocks: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, noise, in article
    text: list[str] = []

    def end_block() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                blocks.append((words, stack[-1][1], stack[-1][3]))

    at = 0
    html = html or ""
    for token in _TOKEN.finditer(html):
        if token.start() > at and not stack[-1][2]:
            text.append(html[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag in ("br", "td", "th"):
            text.append(" ")
        if not tag or tag in _VOID - {"hr"} or (tag not in _BLOCKS and tag not in _NOISE):
            continue
        end_block()
        if closing:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if open_at:
                del stack[open_at:]
            continue
        if tag == "hr":
            continue
        if stack[-1][0] == "p" or (tag in ("li", "tr", "dt", "dd") and stack[-1][0] == tag):
            stack.pop()  # these end where the next begins
        _, path, noise, article = stack[-1]
        names, hidden = _marks(token[4]) if token[4] else ("", False)
        if tag in _MAIN:
            noise |= hidden or bool(_COMMENT_WORDS.search(names))
            article = True
        elif tag not in ("html", "body"):
            said = _HEADER_WORDS.sub("", names) if article else names
            noise |= hidden or tag in _NOISE or (tag == "header" and not article) or bool(said and _NOISE_WORDS.search(said))
        stack.append((tag, f"{path}/{tag}.{names}" if names else f"{path}/{tag}", noise, article))
    if at < len(html) and not stack[-1][2]:
        text.append(html[at:])
    end_block()
    return blocks


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z]+://|[/?#:].*", "", (url or "").lower())


def _importance(pages: DataFrame) -> DataFrame:
    """``(host, noise)``: numbers of the containers that are alike on most different pages of a host."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks = read_page(html)
                # copies of an article on several pages count once for what is inside it
                page = {inside: _number("\n".join(b[0] for b in blocks if b[2] or not inside)) for inside in (False, True)}
                by_path: dict[tuple[str, bool], list[str]] = {}
                for words, path, article in blocks:
                    by_path.setdefault((path, article), []).append(words)
                rows += [(_host(url), _number(p), _number("\n".join(x)), len(x), page[inside]) for (p, inside), x in by_path.items()]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "path", "content", "layout", "page"])

    nodes = pages.mapInArrow(describe, "host string, path long, content long, layout long, page long").distinct()

    def entropy(of: str) -> DataFrame:
        """By host and path: entropy of the values over the pages, as a share of the largest possible."""
        counts = nodes.groupBy("host", "path", of).agg(F.count("*").alias("n"))
        spread = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
        return counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.try_divide(spread, F.log(F.sum("n"))).alias(f"{of}_entropy"))

    both = entropy("content").join(entropy("layout").drop("pages"), ["host", "path"])
    low = both.where((F.col("pages") >= LEAST_PAGES) & (F.greatest("content_entropy", "layout_entropy") < LEAST_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_list("path").alias("noise"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages (page_id, url, html)``.

    White space inside a block becomes one space, and blocks are joined by line breaks. Where a page has an
    article or main element, only its text counts. Null or empty html gives an empty text. Pages without
    url share a host without name. Exact copies of a page count once in the style tree; each gives a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column("html").to_pylist():
                blocks = read_page(html)
                inside = any(article for _, _, article in blocks)
                found.append([{"text": words, "path": _number(path)} for words, path, article in blocks if article or not inside])
            blocks = pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("path", pa.int64())])))
            hosts = pa.array([_host(u) for u in batch.column("url").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), hosts, blocks], ["page_id", "url", "host", "blocks"])

    rows = pages.select("page_id", "url", "html")
    read = rows.mapInArrow(extract, "page_id long, url string, host string, blocks array<struct<text:string,path:long>>")
    judged = read.join(_importance(rows), "host", "left")
    kept = F.filter("blocks", lambda b: F.col("noise").isNull() | ~F.array_contains("noise", b["path"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return judged.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
