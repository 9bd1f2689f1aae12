"""Main text of web pages: by what the markup says, and by what the pages of a host share."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, stored, text_of

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|$)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements by what they do to the text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "msqrt", "mstyle", "msub", "msubsup",
          "msup", "mtext", "munder", "semantics"}
#: Elements that may end without a tag: by which ones they end, and in which ones the search for them stops.
PARAGRAPH_ENDS = {"address", "article", "aside", "blockquote", "center", "details", "dir", "div", "dl", "fieldset", "figcaption", "figure",
                  "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
                  "table", "ul"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "tbody": {"thead", "tbody"},
        "tfoot": {"thead", "tbody"}, "option": {"option"}} | dict.fromkeys(PARAGRAPH_ENDS, {"p"})
LIMITS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}} | dict.fromkeys(("td", "th", "tr", "tbody", "tfoot"), {"table"})
PARAGRAPH_LIMITS = {"button", "caption", "object", "table", "td", "th"}
CONTENT = {"article", "main"}
CHROME = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select"}
#: Names in class, id or role attributes that tell what isn't part of the article.
CHROME_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
                "related", "share", "sidebar", "sponsor", "sponsored", "subscribe"}
#: Those that also begin names of content, such as share-price; they count alone or at the end of a name only.
AMBIGUOUS_NAMES = {"comment", "notice", "related", "share"}
#: Words in a row that pages of a host have to share for these to count as boilerplate.
SHARED_WORDS = 8
#: Different articles that have to share a passage to make it a notice; among fewer it can as well be a quotation.
NOTICE_PAGES = 5
#: Joins the numbers of words to that of a suffix start; it has to be odd.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _is_chrome(name: str) -> bool:
    """Whether a name such as ad-slot, site-footer or reader_comments tells of something beside the article."""
    parts = re.split(r"[-_]", name)
    return parts[-1] in CHROME_NAMES or parts[0] in CHROME_NAMES - AMBIGUOUS_NAMES


def _role(tag: str, attributes: str, outer: str) -> str:
    """What an element holds: "main", "chrome" or "open" if nothing tells; it can't be more than what is around it."""
    if outer == "chrome" or tag in CHROME:
        return "chrome"
    if tag not in ("html", "body", *CONTENT):
        names = {name.lower() for found in NAMES.finditer(attributes) for name in re.split(r"\s+", "".join(filter(None, found.groups())))}
        if any(map(_is_chrome, names)):
            return "chrome"
        if "main" in names:
            return "main"
    return "main" if tag in CONTENT else outer


def blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page's articles, and True; without any article those of no known purpose, and False."""
    found: dict[str, list[str]] = {"main": [], "open": [], "chrome": []}
    stack, role, text, at, has_main = [("", "", "open")], "open", [], 0, False
    opened: Counter[str] = Counter()  # elements on the stack

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found[role].append(joined)
        text.clear()

    def close(tag: str) -> None:
        if not opened[tag]:
            return
        depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)
        inner = stack[depth + 1:]
        opened.subtract(name for name, *_ in stack[depth:])
        del stack[depth:]
        # An inline element can end before blocks that began in it; these go on without it.
        if tag in INLINE and any(name not in INLINE for name, *_ in inner):
            for name, attributes, _ in inner:
                push(name, attributes, _role(name, attributes, stack[-1][2]))

    def push(tag: str, attributes: str, role: str) -> None:
        stack.append((tag, attributes, role))
        opened[tag] += 1

    def end_before(tag: str) -> None:
        """Ends the element that can't hold `tag`, such as a paragraph before the next one."""
        ends = ENDS.get(tag, ())
        if any(opened[name] for name in ends):
            limits = LIMITS.get(tag, PARAGRAPH_LIMITS)
            for name, *_ in reversed(stack):
                if name in ends:
                    close(name)
                    break
                if name in limits:
                    break

    while at < len(page):
        token = TOKEN.search(page, at)
        if role != "chrome":
            text.append(page[at:token.start() if token else len(page)])
        if not token:
            break
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            if tag == "br":
                text.append(" ")
            elif tag not in INLINE:
                end_block()
        else:
            if tag not in INLINE:
                end_block()
            if closing:
                close(tag)
            else:
                end_before(tag)
                push(tag, token[3], _role(tag, token[3], stack[-1][2]) if token[3] or tag not in INLINE else stack[-1][2])
            if stack[-1][2] != role:
                end_block()
                role = stack[-1][2]
                has_main = has_main or role == "main"
    end_block()
    return (found["main"], True) if has_main else (found["open"], False)


def _suffixes(text: str) -> np.ndarray:
    """A number for the first SHARED_WORDS words of each suffix of a text's words that has so many."""
    words = text.split()
    count = max(len(words) - SHARED_WORDS + 1, 0)
    numbers = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    starts = np.zeros(count, np.uint64)
    for i in range(SHARED_WORDS):
        starts = starts * FACTOR + numbers[i:i + count]
    return starts.view(np.int64)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts])


def unshared(text: str, shared: np.ndarray) -> str:
    """What remains of a text's lines without the words that lie in any of the `shared` suffix starts, which are in order."""
    starts = _suffixes(text)
    if not len(shared) or not len(starts):
        return text
    found = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, starts), len(shared) - 1)] == starts)
    covered = np.zeros(len(starts) + SHARED_WORDS, np.int64)
    covered[found] += 1
    covered[found + SHARED_WORDS] -= 1
    keep, at, out = np.cumsum(covered) == 0, 0, []
    for line in text.split("\n"):
        words = line.split()
        out.append(" ".join(word for word, kept in zip(words, keep[at:at + len(words)]) if kept))
        at += len(words)
    return "\n".join(filter(None, out))


def _without_shared(pages: DataFrame) -> DataFrame:
    """`id`, `url` and `text` of pages, without the suffix starts that `shared` lists for each."""
    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unshared(text, np.array(shared or (), np.int64)) for text, shared in
                     zip(batch.column("text").to_pylist(), batch.column("shared").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return pages.select("id", "url", "text", "shared").mapInArrow(rest, pages.select("id", "url", "text").schema)


def _own_text(pages: DataFrame) -> DataFrame:
    """Pages without an article element, less what two different ones of a host begin a suffix with."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_suffixes(text)) for text in batch.column("text").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([batch.column("host").take(rows), batch.column("page").take(rows),
                                              pa.array(_joined(found))], ["host", "page", "start"])

    starts = pages.select("host", "page", "text").mapInArrow(suffixes, "host STRING, page BIGINT, start BIGINT")
    shared = starts.groupBy("host", "start").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a < b").select("host", "start")
    of_page = starts.join(shared, ["host", "start"]).groupBy("host", "page").agg(F.sort_array(F.collect_set("start")).alias("shared"))
    return _without_shared(pages.join(of_page, ["host", "page"], "left"))


def _host_notices(articles: DataFrame) -> DataFrame:
    """For each host the suffix starts, in order, that over half of its different articles have.

    A start that so many articles have also falls into a bucket that so many rows have. Each host has as many
    buckets as its articles have characters on average, several for each word of an article, so few fill by
    chance. Only the suffixes in full buckets are brought together and counted.
    """
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column("host").dictionary_encode()
            found = [np.unique(_suffixes(text) % size) + (host << 32) for host, size, text in
                     zip(hosts.indices.to_pylist(), batch.column("size").to_pylist(), batch.column("text").to_pylist())]
            keys, counts = np.unique(_joined(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([hosts.dictionary.take(pa.array(keys >> 32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)),
                                              pa.array(counts.astype(np.int64))], ["host", "bucket", "n"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, least = [], [], []
            for row, (text, size, full) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("text", "size", "full")))):
                starts = np.unique(_suffixes(text))
                often = starts[np.isin(starts % size, full)]
                rows.append(np.full(len(often), row))
                found.append(often)
                least.append(np.full(len(often), starts[0] if len(starts) else 0))
            rows = pa.array(_joined(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(rows), batch.column("articles").take(rows), pa.array(_joined(found)),
                 pa.array(_joined(least))], ["host", "articles", "start", "least"])

    hosts = stored(articles.groupBy("host").agg(F.countDistinct("page").alias("articles"), F.ceil(F.avg(F.length("text")) + 1).alias("size"))
                   .where(F.col("articles") >= NOTICE_PAGES), "page-hosts")
    full = (articles.select("host", "text").join(hosts, "host").select("host", "size", "text")
            .mapInArrow(count_buckets, "host STRING, bucket INT, n BIGINT").groupBy("host", "bucket").agg(F.sum("n").alias("n"))
            .join(hosts, "host").where("2 * n > articles").groupBy("host", "articles", "size").agg(F.collect_list("bucket").alias("full")))
    # Near-copies of an article mostly have the same least start, so they count as one article here.
    starts = (articles.select("host", "text").join(stored(full, "page-buckets"), "host")
              .mapInArrow(suffixes, "host STRING, articles BIGINT, start BIGINT, least BIGINT"))
    return (starts.groupBy("host", "articles", "start").agg(F.countDistinct("least").alias("n"))
            .where((F.col("n") >= NOTICE_PAGES) & (2 * F.col("n") > F.col("articles")))
            .groupBy("host").agg(F.sort_array(F.collect_list("start")).alias("shared")))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """`id_column`, `url_column` and the main text of every page; blocks are lines.

    The markup tells which blocks may belong to the article: those in article and main elements without the
    menus, notices, adverts, forms and comments inside them, or without such elements all blocks of
    no known purpose. Then the pages of each host are compared: all suffixes of their words meet by their first
    SHARED_WORDS words, as neighbours in a suffix array of the host would. What over half of a host's different
    articles have in common, and NOTICE_PAGES at least, is a notice and goes; passages that fewer
    articles share stay. On pages without an article element, what two different pages share is boilerplate.
    Null pages and pages without text give an empty text. Pages that are equal throughout are one page in this comparison.
    """
    small_batches(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), text_of(html_column).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column("html").to_pylist()
            found = [blocks(page) for page in pages]
            texts = ["\n".join(b) for b, _ in found]
            keys = [xxhash.xxh64_intdigest(text if sure else page) - (1 << 63) for page, text, (_, sure) in zip(pages, texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(keys, pa.int64()),
                                              pa.array([sure for _, sure in found], pa.bool_())], ["id", "url", "text", "page", "sure"])

    parsed = (stored(rows.mapInArrow(parse, f"id {kind}, url STRING, text STRING, page BIGINT, sure BOOLEAN"), "page-texts")
              .withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))))
    articles = parsed.where("sure")
    notices = stored(_host_notices(articles.where("host <> ''")), "page-notices")
    return (articles.join(notices, "host", "left_anti").select("id", "url", "text")
            .union(_without_shared(articles.join(notices, "host")))
            .union(_own_text(parsed.where("NOT sure")))
            .withColumnsRenamed({"id": id_column, "url": url_column}))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The article on every page, and its length in characters."""
    return main_text(read(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))
