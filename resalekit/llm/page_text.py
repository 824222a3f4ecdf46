"""The main text of web pages, by comparing each page with its neighbours on the same host.

Pages of one host are put in order of their URL path. A page and the pages next to it are
usually made from one template, so text lines that both have, in the same order (a longest
common subsequence), belong to the template. Articles may quote each other, so an article
element that has lines of its own also keeps those it shares.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from resalekit.llm.common import read_table, stored, task_count

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title|object)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
ARTICLE = {"article", "main"}
#: Elements that never hold an article's text.
CHROME = set("nav footer aside form button menu dialog head".split())
#: Words that mark an element as something else than the article, if its class, id, role or label consists of them and words of layout.
CHROME_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs sidebar aside widget footer masthead "
    "cookie cookies consent notice alert popup modal newsletter subscribe subscription share sharing social related recommended comment comments disqus reply replies "
    "respond search login signup pagination pager toolbar contentinfo complementary".split()
)
LAYOUT_WORDS = set(
    "area articles bar block bottom box btn button buttons column container content desktop fixed form global group header icons inner item items left links list main mobile "
    "module outer page panel posts primary reader readers right row secondary section site slot sticky stories strip this thread top unit user users wrap wrapper".split()
)


class Line(NamedTuple):
    """A block of text: the number of the article element around it (0 or less: none), and whether its markup rules it out."""

    text: str
    article: int
    chrome: bool


def marks_chrome(attributes: str) -> bool:
    """Whether a tag's attributes name it as something else than the article.

    Names count as a whole: ``share-buttons`` is a row of buttons, ``share-prices`` a subject.
    """
    for kind, *values in _ATTRIBUTE.findall(attributes):
        value = re.sub("([a-z])([A-Z])", r"\1-\2", "".join(values)).lower()
        for name in [value] if kind.lower() == "aria-label" else value.split():
            words = set(re.findall("[a-z]+", name))
            if words & CHROME_WORDS and words <= CHROME_WORDS | LAYOUT_WORDS:
                return True
    return False


def page_lines(source: str) -> list[Line]:
    """The non-empty text blocks of a page in order, with white space folded and references decoded."""
    lines: list[Line] = []
    open_tags: list[tuple[str, int, bool]] = [("", 0, False)]
    held: list[str] = []
    articles = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            lines.append(Line(text, *open_tags[-1][1:]))

    for token in _TOKEN.finditer(source):
        name = token["name"]
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                held.append(token[0])
            continue
        name = name.lower()
        if name == "br":
            held.append(" ")
        if name in VOID:
            if name == "hr":
                flush()
            continue
        if token["end"]:
            at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            if name not in INLINE or at and open_tags[at][2] != open_tags[at - 1][2]:
                flush()
            if at and (name not in INLINE or all(tag in INLINE for tag, _, _ in open_tags[at:])):
                del open_tags[at:]
            continue
        _, article, chrome = open_tags[-1]
        if name not in INLINE:
            flush()
            closes = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}.get(name, set())
            while len(open_tags) > 1 and open_tags[-1][0] in INLINE | {"p"} | closes:
                open_tags.pop()
            _, article, chrome = open_tags[-1]
        marked = token["rest"] and (_HIDDEN.search(token["rest"]) or marks_chrome(token["rest"]))
        now_chrome = chrome or name in CHROME or bool(marked) and name not in ARTICLE | {"body", "html"} or name == "header" and not article
        if now_chrome != chrome:
            flush()
        if name == "article":
            articles += 1
            article = articles
        elif name == "main":
            article = article or -1
        open_tags.append((name, article, now_chrome))
    flush()
    return lines


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, by bit-parallel rows."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    rows = [row]
    for line in a:
        step = row & places.get(line, 0)
        row = ((row + step) | (row - step)) & full
        rows.append(row)
    out, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            out.append(i)
    return out[::-1]


def main_text(lines: list[Line], shared: set[int]) -> str:
    """The main text of a page from the lines that markup does not rule out, given the places of those that neighbours share.

    On a page without article elements, ``main`` is the article.
    """
    articles = any(line.article > 0 for line in lines)
    own = {line.article for i, line in enumerate(lines) if i not in shared and (line.article > 0 or line.article < 0 and not articles)}
    return "\n".join(line.text for i, line in enumerate(lines) if i not in shared or line.article in own)


def url_neighbours(pages: DataFrame) -> DataFrame:
    """``pages`` (``host``, ``path``, ``key``, ``lines``) with the lines of the pages before and after each on its host.

    The order is cut into ranges, so a host may be as large as it likes; the ends of neighbouring
    ranges, two rows each, are matched afterwards.
    """
    order = ["host", "path", "key"]
    ranged = pages.repartitionByRange(task_count(pages.sparkSession), *order).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    inside = Window.partitionBy("range").orderBy(*order)
    row = F.struct("host", "lines")
    ends = ranged.groupBy("range").agg(F.min_by(row, F.struct(*order)).alias("first"), F.max_by(row, F.struct(*order)).alias("last"))
    across = Window.orderBy("range")  # one row per range
    ends = ends.select("range", F.lag("last").over(across).alias("left"), F.lead("first").over(across).alias("right"))
    beside = ranged.select("*", F.lag(row).over(inside).alias("b"), F.lead(row).over(inside).alias("a")).join(F.broadcast(ends), "range")
    before, after = F.coalesce("b", "left"), F.coalesce("a", "right")
    return beside.select("key", "lines", F.when(before["host"] == F.col("host"), before["lines"]).alias("before"), F.when(after["host"] == F.col("host"), after["lines"]).alias("after"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every whole page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input row.

    Null and empty pages, and pages without an article, give an empty text. Pages without a
    URL are compared with each other. Only lines that markup does not rule out are compared.
    Pages of a host that agree in all of them are copies and count as one page, so each meets
    the next differing one. A neighbour that shares more than half of this text is nearly a copy
    rather than a page of the same template, and it is not used.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), F.xxhash64("url", "html").alias("key"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for source in batch.column("html"):
                texts = [line.text for line in page_lines(source.as_py() or "") if not line.chrome]
                found.append([(xxh3_64_intdigest(t.encode("utf-8", "replace")) >> 1, len(t)) for t in texts])
            lines = pa.array([[{"hash": h, "size": n} for h, n in x] for x in found], pa.list_(pa.struct([("hash", pa.int64()), ("size", pa.int64())])))
            yield pa.record_batch([batch.column("host"), batch.column("path"), batch.column("key"), lines], ["host", "path", "key", "lines"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lines, *others in zip(*(batch.column(c).to_pylist() for c in ("lines", "before", "after"))):
                own, shared = [line["hash"] for line in lines], set()
                for other in filter(None, others):
                    common = common_lines(own, [line["hash"] for line in other])
                    if 2 * sum(lines[i]["size"] for i in common) <= sum(line["size"] for line in lines):
                        shared.update(common)
                out.append(sorted(shared))
            yield pa.record_batch([batch.column("key"), pa.array(out, pa.list_(pa.int32()))], ["key", "shared"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, shared = batch.column("html").to_pylist(), batch.column("shared").to_pylist()
            texts = [main_text([line for line in page_lines(source or "") if not line.chrome], set(places or ())) for source, places in zip(sources, shared)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z]+://", "")
    keyed = pages.select(F.lower(F.substring_index(address, "/", 1)).alias("host"), F.regexp_extract(address, "/([^?#]*)", 1).alias("path"), "key", "html")
    line = "array<struct<hash: long, size: long>>"
    digests = keyed.mapInArrow(digest, f"host string, path string, key long, lines {line}").where(F.size("lines") > 0)
    digests = stored(digests.withColumn("content", F.xxhash64("host", "lines")), "page-lines")  # read twice below
    first = digests.groupBy("content").agg(F.min_by(F.struct("host", "path", "lines"), F.struct("path", "key")).alias("page"))
    shared = url_neighbours(first.select("page.*", F.col("content").alias("key"))).mapInArrow(compare, "key long, shared array<int>").where(F.size("shared") > 0)
    shared = digests.select("key", "content").distinct().join(shared.withColumnRenamed("key", "content"), "content").select("key", "shared")
    page_id, url = pages.schema["page_id"].dataType.simpleString(), pages.schema["url"].dataType.simpleString()
    return pages.join(shared, "key", "left").select("page_id", "url", "html", "shared").mapInArrow(extract, f"page_id {page_id}, url {url}, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
