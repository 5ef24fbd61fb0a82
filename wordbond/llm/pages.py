"""Main text of web pages, found by deducing the template of each host.

Pages of one host are made from one template, so the elements that belong to it occur equally often on every page.
For every element of a host, named by the path of elements around it, its occurrence vector (how often it is on
each page) is condensed to a hash; elements with equal vectors form an equivalence class.  Classes whose
elements occur once a page nest into the template, and what the pages put between them are its slots.

Slots that menus, footers, adverts and the like use are known by their names, and slots that say the same on every page are
part of the template.  The article is the outermost article element that the template has, with all it holds; in a
template without one, it is the innermost element that holds nearly all of the host's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.words import slices
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

ARTICLE_SHARE = 0.98  # of a host's text that the article must hold if it is no article element
OUTERMOST_ARTICLE = r"^(?:/(?!article\b)[^/]*)*/article(?:\.[^/]*)?$"
MAX_DEPTH = 256  # elements nested deeper count as parts of the one at this depth
MIN_SAME_PAGES = 5  # pages that must agree before a text counts as part of the template

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|object|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"  # only a value's first quote opens a quotation
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements that hold other elements, elements that end a line of text, and elements that are never article text.
CONTAINERS = set("html head body main article section div nav aside header footer form ul ol dl table figure dialog menu".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre address hr details summary".split())
NOT_TEXT = set("head nav aside footer form dialog menu".split())
NEVER_FURNITURE = set("html body main article".split())
# Names made up of these words only, as class, id or role, mark menus, notices, adverts, reader comments and other page furniture.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "alert popup modal overlay newsletter subscribe subscription signup login search sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer contentinfo complementary comment comments reply replies disqus discussion share sharing social "
    "related recommended recommendations pagination pager toolbar widget".split()
)


@dataclass
class Run:
    """Text between two tags: the elements around it, and whether a new block begins with it."""

    path: str
    text: str
    new_block: bool


def read_page(page: str, holders: frozenset[int] = frozenset()) -> tuple[list[Run], list[str]]:
    """Text of a page outside page furniture, and the paths of all container elements outside it.

    Names never make furniture of html, body, main and article elements, nor of elements that hold the page's article:
    if all main and article elements are within furniture by name, the page is read again with the places of
    the elements around them as ``holders``.
    """
    runs: list[Run] = []
    paths: list[str] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, within page furniture
    named: list[tuple[int, int]] = []  # depth and place of open elements that are furniture by name
    around: set[int] = set()
    has_article = False
    new_block = True
    for token in TOKENS.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text is not None:
            if not stack[-1][2]:
                runs.append(Run(stack[-1][1], html.unescape(text), new_block))
                new_block = False
        elif tag:
            tag = tag.lower()
            if tag == "br" and runs:
                runs.append(Run(stack[-1][1], " ", new_block))
            new_block = new_block or tag in BLOCKS
            if tag not in CONTAINERS:
                continue
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
                    named = [element for element in named if element[0] < depth]
                continue
            names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
            words = {word for word in re.split(r"[^a-z]+", names) if word}
            outside = stack[-1][2] or tag in NOT_TEXT
            outside = outside or (tag == "header" and not any(open_tag == "article" for open_tag, *_ in stack))
            if tag in NEVER_FURNITURE:
                if tag in ("main", "article"):
                    has_article = has_article or not outside
                    if not any(open_tag in NOT_TEXT for open_tag, *_ in stack):
                        around.update(place for _, place in named)
            elif token.start() not in holders and any(set(re.findall("[a-z]+", name)) <= FURNITURE for name in names.split() if re.search("[a-z]", name)):
                outside = True
                named.append((len(stack), token.start()))
            deep = len(stack) > MAX_DEPTH
            path = stack[-1][1] if deep else f"{stack[-1][1]}/{'.'.join([tag, *sorted(words)])}"
            stack.append((tag, path, outside))
            if not (outside or deep):
                paths.append(path)
    if around and not has_article and not holders:
        return read_page(page, frozenset(around))
    return runs, paths


def _within(path: str, element: str) -> bool:
    return path == element or path.startswith(element + "/")


def text_of(runs: list[Run], article: str | None, template: list[str]) -> str:
    """Blocks of the article, one a line; of the whole page if it lacks that element.

    Elements of ``template`` are left out, except in an article element, which is taken whole.
    """
    if article is None or not any(_within(run.path, article) for run in runs):
        article = ""
    elif re.match(OUTERMOST_ARTICLE, article):
        template = []
    blocks: list[list[str]] = [[]]
    pending = False
    for run in runs:
        pending = pending or run.new_block
        if (article and not _within(run.path, article)) or any(_within(run.path, element) for element in template):
            continue
        if pending:
            blocks.append([])
            pending = False
        blocks[-1].append(run.text)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _said(runs: list[Run]) -> dict[str, tuple[int, int]]:
    """Number of characters and hash of the text within every element path, white space aside."""
    lengths: Counter[str] = Counter()
    hashes: dict[str, xxhash.xxh64] = {}
    for run in runs:
        text = "".join(run.text.split())
        path = run.path if text else ""
        while path:
            lengths[path] += len(text)
            hashes.setdefault(path, xxhash.xxh64()).update(text)
            path = path[: path.rfind("/")]
    return {path: (lengths[path], digest.intdigest() - (1 << 63)) for path, digest in hashes.items()}


def _elements(pages: DataFrame) -> DataFrame:
    """Rows (host, page, path, times, chars, says): every element path of every page of pages(host, page, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                rows = batch.slice(part.first_row, len(part))
                found = []
                for number, page in enumerate(rows.column(2).to_pylist()):
                    runs, paths = read_page(page or "")
                    said = _said(runs)
                    found += ((number, path, times, *said.get(path, (0, 0))) for path, times in Counter(paths).items())
                number, *columns = zip(*found) if found else [()] * 5
                taken = rows.take(pa.array(number, pa.int64()))
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
                arrays = [taken.column(0), taken.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))]
                yield pa.RecordBatch.from_arrays(arrays, ["host", "page", "path", "times", "chars", "says"])

    return pages.mapInArrow(run, "host string, page long, path string, times long, chars long, says long")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Rows (host, article, template) for every host of pages(host, page, html): element paths, see `text_of`."""
    elements = _elements(pages).groupBy("host", "path").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("times").alias("times"),
        F.sum("chars").alias("chars"),
        (F.min("says") == F.max("says")).alias("same"),
    )
    classes = elements.groupBy("host", "vector", "pages").agg(
        F.collect_list(F.when(F.col("times") == F.col("pages"), F.struct("path", "chars", "same"))).alias("members")
    )
    # The widest class that occurs once a page is the template's frame; smaller ones fill optional slots.
    whole = classes.groupBy("host").agg(F.max("pages").alias("host_pages"))
    slots = (
        classes.join(whole, "host")
        .where(2 * F.col("pages") >= F.col("host_pages"))
        .select("host", "pages", F.inline("members"))
        .groupBy("host")
        .agg(F.max("chars").alias("most"), F.collect_list(F.struct("path", "chars", "same", "pages")).alias("slots"))
    )
    holds_article = F.filter("slots", lambda slot: slot["chars"] >= ARTICLE_SHARE * F.col("most"))
    deepest = F.array_max(F.transform(holds_article, lambda slot: F.struct(F.size(F.split(slot["path"], "/")), slot["path"])))
    articles = F.filter("slots", lambda slot: slot["path"].rlike(OUTERMOST_ARTICLE))
    largest = F.array_max(F.transform(articles, lambda slot: F.struct(slot["chars"], slot["path"])))
    fixed = F.filter(
        "slots",
        lambda slot: slot["same"] & (slot["pages"] >= MIN_SAME_PAGES) & (2 * slot["chars"] < F.col("most")),
    )
    return slots.select("host", F.coalesce(largest["path"], deepest["path"]).alias("article"), fixed["path"].alias("template"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (id, url, text) for every row of ``pages``: the article's blocks in page order, one a line.

    Null and empty pages have an empty text.  Pages with a null url count as one host.  A page without its host's
    article element, or of a host too varied to have one, gives all text outside page furniture.  Repeated rows are
    kept.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    source = pages.select(
        host.alias("host"), F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html")
    )
    templates = deduce_templates(source.select("host", F.xxhash64("id", "url", "html").alias("page"), "html"))
    templates = save_and_reload(templates, f"{work_dir(spark, 'pages')}/templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("html")):
                rows = batch.slice(part.first_row, len(part))
                columns = (rows.column(name).to_pylist() for name in ("html", "article", "template"))
                texts = [text_of(read_page(page or "")[0], article, template or []) for page, article, template in zip(*columns)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = source.schema["id"].dataType.simpleString()
    # Templates are small: Spark sends them to all workers while they are, and splits large hosts otherwise.
    found = source.join(templates, "host", "left").mapInArrow(run, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def main_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
