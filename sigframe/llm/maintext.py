"""Main text of web pages: markup first, then a suffix array per host.

Where a page says which part is its article, that part is its text, without
the menus, adverts, forms and comments inside it.  Other pages give all blocks
that no menu, footer or similar element holds.  What such pages of one host
repeat is boilerplate too: the words of a page form one stream, and any run of
``run_words`` words that also occurs on a different page of the host is removed.
Pages with the same words are one page, and pages that share more than half of
their runs are copies of one text, which don't make each other's runs
boilerplate.

Articles are compared too, since a notice or menu may stand inside one without
any mark.  An article's headings, paragraphs, lists and tables are its text, even
where an advert elsewhere quotes them.  Any other block of it goes if articles of
different pages hold it and the host also shows it outside an article.

A suffix array would sort the suffixes of all streams of a host and compare
neighbours.  Two suffixes share a run of n words exactly if they are equal
when cut after n words, so the suffixes are cut and grouped instead.  The
result is the same, and a host with a third of all pages is spread over all
tasks.
"""

from __future__ import annotations

import html
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.storage import stored

TOKEN = regex.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", regex.IGNORECASE | regex.DOTALL)
NAMED = regex.compile(r"\b(?P<attribute>class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.IGNORECASE)

#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CHROME = set("aside button dialog footer head header menu nav select".split())
#: Words in a class, id or role that mark an element as no part of the text.
EXTRA_NAMES = set("ad ads advert advertisement comment comments consent cookie cookies newsletter notice popup promo "
                  "related sponsored".split())
#: Words that do the same, but also tell how an element around the article is laid out, such as "has-sidebar".
LAYOUT_NAMES = set("banner breadcrumb breadcrumbs footer header menu nav navbar navigation share sidebar social".split())
#: Inside an article such a word must be a whole name, or stand with nothing but words for containers, and headings,
#: paragraphs, lists and tables are text whatever their name.  Titles stand in headers and banners, and an id may name
#: what a section is about, so neither says there that an element is a page's layout.
CONTAINERS = set("area bar block bottom box button buttons container content form group icon icons inner item items left "
                 "link links list posts right section slot stories top unit widget wrap wrapper".split())
ARTICLE_LAYOUT = LAYOUT_NAMES - {"banner", "header"}
ARTICLE_TEXT = set("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th tr "
                   "ul".split())

#: IN_LAYOUT and IN_EXTRA are inside a form or an element with such a name, where only an article can be text.
OPEN, IN_MAIN, IN_ARTICLE, IN_CHROME, IN_LAYOUT, IN_EXTRA, LAYOUT_ARTICLE, EXTRA_ARTICLE = range(8)


def _no_article_text(name: str, rest: str) -> bool:
    """Whether an element inside an article is an advert, a form, a comment or the like and not part of its text."""
    if name == "form":
        return True
    if name in ARTICLE_TEXT:
        return False
    for attribute, *values in NAMED.findall(rest):
        unwanted = EXTRA_NAMES if attribute.lower() == "id" else EXTRA_NAMES | ARTICLE_LAYOUT
        for value in "".join(values).lower().split():
            words = set(filter(None, regex.split(r"[^a-z]+", value)))
            if words & unwanted and words <= unwanted | CONTAINERS:
                return True
    return False


def _region(name: str, rest: str, around: int) -> int:
    """Where the content of an element belongs, given where the element stands."""
    in_article = around in (IN_ARTICLE, LAYOUT_ARTICLE, EXTRA_ARTICLE)
    if around == IN_CHROME or name in CHROME and not (name == "header" and (in_article or around == IN_MAIN)):
        return IN_CHROME
    if name in ("html", "body"):
        return around
    if name == "main":
        return around if in_article else IN_MAIN
    if in_article:
        return IN_CHROME if _no_article_text(name, rest) else around
    names = {word for _, *values in NAMED.findall(rest) for word in regex.split(r"[^a-z]+", "".join(values).lower())}
    extra, layout = bool(names & EXTRA_NAMES), name == "form" or bool(names & LAYOUT_NAMES)
    if name == "article":
        return EXTRA_ARTICLE if extra or around == IN_EXTRA else LAYOUT_ARTICLE if around == IN_LAYOUT else IN_ARTICLE
    return IN_EXTRA if extra or around == IN_EXTRA else IN_LAYOUT if layout else around


def _choose(blocks: dict[int, list[str]], seen: set[int]) -> tuple[bool, int]:
    """Whether the text is a marked article, and the region that holds it.

    An article inside a form or a named element is the page's own if none
    stands outside and it is longer than the text around.  One among adverts,
    comments and the like is so only if the page has no other text.
    """
    marked = bool(seen & {IN_MAIN, IN_ARTICLE})
    region = IN_ARTICLE if marked else OPEN
    if not blocks[IN_ARTICLE] or IN_ARTICLE not in seen:
        if sum(map(len, blocks[LAYOUT_ARTICLE])) > sum(map(len, blocks[region])):
            return True, LAYOUT_ARTICLE
        if not blocks[region] and blocks[EXTRA_ARTICLE]:
            return True, EXTRA_ARTICLE
    return marked, region


def page_parts(page: str) -> tuple[bool, list[str], list[int], list[str]]:
    """Whether the page marks its article, the text blocks of the article or else of the open page, and all others.

    Between them stand the places of the text blocks that no heading, paragraph, list or table holds.
    """
    blocks: dict[int, list[str]] = {region: [] for region in range(8)}
    loose: dict[int, list[int]] = {region: [] for region in range(8)}
    stack: list[tuple[str, int, bool]] = [("", OPEN, False)]
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, region, in_text = stack[-1]
            region = IN_ARTICLE if region == IN_MAIN else region
            if not in_text:
                loose[region].append(len(blocks[region]))
            blocks[region].append(text)
        pieces.clear()

    seen = set()
    for token in TOKEN.finditer(page):
        text, name = token["text"], (token["name"] or "").lower()
        if text:
            pieces.append(text)
        elif name in INLINE and not (NAMED.search(token["rest"]) or token["close"]):
            if name == "br":
                pieces.append(" ")
        elif name:
            rest = token["rest"]
            if token["close"]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if name not in INLINE or at and stack[at][1] != stack[at - 1][1]:
                    end_block()
                if at:
                    del stack[at:]
            else:
                region = _region(name, rest, stack[-1][1])
                if name not in INLINE or region != stack[-1][1]:
                    end_block()
                seen.add(region)
                if name not in VOID and not rest.endswith("/"):
                    stack.append((name, region, stack[-1][2] or name in ARTICLE_TEXT))
    end_block()
    marked, chosen = _choose(blocks, seen)
    return marked, blocks[chosen], loose[chosen], [block for region in blocks if region != chosen for block in blocks[region]]


def page_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the text blocks of the article or else of the open page."""
    return page_parts(page)[:2]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            marked, blocks, loose, outside = zip(*(page_parts(page or "") for page in part.column("html").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(marked), pa.array(blocks, pa.list_(pa.string())),
                 pa.array(loose, pa.list_(pa.int32())), pa.array(outside, pa.list_(pa.string()))],
                names=["page_id", "url", "marked", "blocks", "loose", "outside"])


def _cut_suffixes(run_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, key, blocks in zip(*(batch.column(c).to_pylist() for c in ("host", "page_key", "blocks"))):
                words = [word for block in blocks for word in block.split()]
                cut = np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + run_words]))
                                for i in range(len(words) - run_words + 1)], np.uint64).view(np.int64)
                if len(cut):
                    runs = np.unique(cut)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([host] * len(cut), pa.string()), pa.array([key] * len(cut), pa.int64()),
                         pa.array(np.full(len(cut), runs[0])), pa.array(range(len(cut)), pa.int32()), pa.array(cut),
                         pa.array([runs, *[None] * (len(cut) - 1)], pa.list_(pa.int64()))],
                        names=["host", "page_key", "least", "at", "suffix", "runs"])

    return run


def _repeated(suffixes: DataFrame, runs: DataFrame) -> DataFrame:
    """host, page_key and the places of the ``suffixes`` that a different page of the host also has.

    A run's pages are represented by the first and the last in the order of
    their smallest run, which copies mostly have in common.  So a page is
    compared with few others, however many share its menu.  Pages are compared
    by all their ``runs``.
    """
    page = F.struct("least", "page_key")
    shared = (suffixes.groupBy("host", "suffix").agg(F.min(page).alias("low"), F.max(page).alias("high"))
              .where("low.page_key <> high.page_key"))
    found = (suffixes.join(shared, ["host", "suffix"])
             .select("host", "page_key", "at", F.explode(F.array("low.page_key", "high.page_key")).alias("other"))
             .where("page_key <> other"))
    others = runs.select("host", F.col("page_key").alias("other"), F.col("runs").alias("other_runs"))
    common = F.size(F.array_intersect("runs", "other_runs"))
    different = (found.select("host", "page_key", "other").distinct()
                 .join(runs, ["host", "page_key"]).join(others, ["host", "other"])
                 .where(common * 3 <= F.size("runs") + F.size("other_runs")).select("host", "page_key", "other"))
    return (found.join(different, ["host", "page_key", "other"])
            .groupBy("host", "page_key").agg(F.collect_set("at").alias("repeated")))


def _repeated_runs(pages: DataFrame, run_words: int) -> DataFrame:
    """host, page_key and the places of the runs of words that a different page of the host also has."""
    suffixes = stored(pages.mapInArrow(
        _cut_suffixes(run_words),
        "host string, page_key long, least long, at int, suffix long, runs array<long>"), "suffixes")
    return _repeated(suffixes, suffixes.where("runs IS NOT NULL").select("host", "page_key", "runs"))


def _notices(articles: DataFrame, run_words: int) -> DataFrame:
    """host, page_key and the places of loose blocks that different articles of a host hold and that also stand outside one.

    Blocks are suffixes cut at the end of their block, and those of fewer than ``run_words`` words are not compared.
    """
    def long_blocks(column: str, *others: str) -> DataFrame:
        return articles.select("host", *others, F.posexplode(column).alias("at", "block")).where(
            F.size(F.split("block", " ")) >= run_words).withColumn("suffix", F.xxhash64("block")).drop("block")

    outside = long_blocks("outside").select("host", "suffix").distinct()
    articles = articles.withColumn("runs", F.array_distinct(F.transform("blocks", lambda block: F.xxhash64(block))))
    inside = long_blocks("blocks", "page_key", "loose", F.array_min("runs").alias("least")).where(
        F.array_contains("loose", F.col("at"))).drop("loose").join(outside, ["host", "suffix"], "left_semi")
    # Few blocks are left.  Once their size is known, no article has to be shuffled to meet them.
    runs = articles.select("host", "page_key", "runs").dropDuplicates(["host", "page_key"])
    return stored(_repeated(stored(inside.distinct(), "blocks-outside"), runs), "notices")


def _unique_runs(run_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, repeated in zip(batch.column("blocks").to_pylist(), batch.column("repeated").to_pylist()):
                covered, at, kept = {i + k for i in repeated or [] for k in range(run_words)}, 0, []
                for block in blocks:
                    words = block.split()
                    kept.append(" ".join(word for i, word in enumerate(words, at) if i not in covered))
                    at += len(words)
                texts.append("\n".join(filter(None, kept)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return run


def main_text(pages: DataFrame, run_words: int = 8) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Blocks keep their order and are joined by line breaks; character
    references are decoded and white space inside a block becomes one space.
    A null page and one without text give an empty text.  A null url counts
    as a host of its own.  Repeated rows count as one page and all come back.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    parsed = stored(rows.mapInArrow(
        _parse, "page_id long, url string, marked boolean, blocks array<string>, loose array<int>, outside array<string>"),
        "blocks")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    # Blocks have single spaces inside, so equal keys mean equal words however they are cut into blocks.
    parsed = parsed.withColumn("host", host).withColumn("page_key", F.xxhash64(F.array_join("blocks", " ")))
    marked, others = parsed.where("marked"), parsed.where("NOT marked")
    kept = F.filter("blocks", lambda _, at: ~F.coalesce(F.array_contains("repeated", at), F.lit(False)))
    articles = marked.join(_notices(marked, run_words), ["host", "page_key"], "left").select(
        "page_id", "url", F.array_join(kept, "\n").alias("text"))
    different = others.select("host", "page_key", "blocks").dropDuplicates(["host", "page_key"])
    unique = others.join(_repeated_runs(different, run_words), ["host", "page_key"], "left").select(
        "page_id", "url", "blocks", "repeated").mapInArrow(
        _unique_runs(run_words), "page_id long, url string, text string")
    return articles.unionByName(unique)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters of every page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
