"""Main text of web pages by a style tree merged from each site's pages.

Pages are read into blocks of text, each with the path of elements that holds it.
Elements whose tag or class names a menu, advert, comment section and the like have no
importance. What remains is judged by the site: the paths of all its pages are merged
into one tree, and a text is judged by how many pages have it at the same path.

* A text that more than half of the pages have is the site's, and is removed everywhere.
* Outside an ``article``, rarer texts are judged as well: a path that looks the same on
  every page and a text that many pages repeat carry little information. Blocks whose
  importance (a logarithm to the base of the site's pages, from 0 to 1) is too low are
  removed, unless they hold most of the page: then the page is a copy of others.

Pages of equal text count once, so copies of a page are no evidence against its text.
A site with few different pages has no evidence and keeps everything.

Of what is left, the ``article`` elements are the page's text if they hold most of it;
otherwise it is the ``main`` element, or else the whole page.

Counts are combined before they are shuffled. The list that a page needs of its site
has texts of many pages only, so it stays far smaller than the site.

Defined results: a NULL or empty page has the empty text; broken markup is read as far
as it goes; a passage inside an ``article`` that at most half of the site's pages share stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.session import fresh_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template svg math object select".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time "
    "tt u var wbr".split()
)
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
# Elements and words of class names that mark what is not the page's own text.
EXTRA_TAGS = set("nav header footer aside form button menu dialog head".split())
EXTRA_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo related replies responses search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
# Ids that name the readers' comments even within an article, where other ids come from headings.
COMMENT_IDS = {"comments", "comments-section", "comment-section", "disqus_thread"}
#: A text that more than this share of a site's pages have is not a page's own.
COMMON_SHARE = 0.5
#: Share of a block's importance that its text decides; its path decides the rest.
TEXT_SHARE = 0.9
LEAST_IMPORTANCE = 0.5
#: So many different pages must have a text before it counts as repeated.
LEAST_PAGES = 4
SALTS = 64


class Block(NamedTuple):
    path: str
    in_main: bool
    in_article: bool
    text: str


def _is_extra(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag or names tell that it isn't the page's own text.

    An article's header holds its headline, and ids within it are made from its headings,
    but for those of the readers' comments.
    Classes of inline elements name a word's look, such as a comment in source code.
    """
    if tag in EXTRA_TAGS:
        return not (tag == "header" and in_article)
    if tag in INLINE or tag in ("html", "body", "main", "article") or "=" not in attributes:
        return False
    for found in NAMES.finditer(attributes):
        if in_article and found[1].lower() == "id":
            if (found[2] or found[3] or found[4] or "").strip().lower() in COMMENT_IDS:
                return True
            continue
        for name in (found[2] or found[3] or found[4] or "").lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] not in ("has", "no", "with") and (parts[0] in EXTRA_NAMES or parts[-1] in EXTRA_NAMES):
                return True
    return False


def all_blocks(html: str | None) -> list[Block]:
    """The page's blocks of text in order, without those of elements that are never its own text."""
    html = html or ""
    blocks: list[Block] = []
    pieces: list[str] = []
    stack = [("", "", False, False, False)]  # tag, path, whether it is in main, in an article, left out

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append(Block(*stack[-1][1:4], text))

    at = 0
    while True:
        token = TOKEN.search(html, at)
        if not stack[-1][4]:
            pieces.append(unescape(html[at : token.start() if token else len(html)]))
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in VOID:
            while stack[-1][0] in INLINE and tag not in INLINE and any(x[0] in SELF_CLOSING.get(tag, ()) for x in stack):
                stack.pop()
            if stack[-1][0] in SELF_CLOSING.get(tag, ()):
                stack.pop()
            _, path, in_main, in_article, out = stack[-1]
            if tag not in INLINE:
                path = f"{path}/{tag}"
            out = out or _is_extra(tag, token[3], in_article)
            in_main, in_article = in_main or tag == "main", in_article or tag == "article"
            stack.append((tag, path, in_main, in_article, out))
    end_block()
    return blocks


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - 2**63


def _holds_most(some: list[Block], blocks: list[Block]) -> bool:
    return 2 * sum(len(block.text) for block in some) > sum(len(block.text) for block in blocks)


def page_blocks(html: str | None, common: Collection[int] = (), repeated: Collection[int] = ()) -> list[Block]:
    """The blocks of the page's main text, given the keys of texts that most or many pages of its site have."""
    blocks = [block for block in all_blocks(html) if not common or _key(block.path, block.text) not in common]
    if repeated:
        own = [block for block in blocks if block.in_article or _key(block.path, block.text) not in repeated]
        if _holds_most(own, blocks):
            blocks = own
    articles = [block for block in blocks if block.in_article]
    if _holds_most(articles, blocks):
        return articles
    return [block for block in blocks if block.in_main] or blocks


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page adds to its site's tree: the page itself, the look of each path, and its texts."""
    for batch in batches:
        hosts: list[str] = []
        pages: list[int] = []
        ends = [0]
        nodes: list[tuple[int, bool, int | None, int | None]] = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            blocks = all_blocks(html)
            if not blocks:
                continue
            texts = {_key(b.path, b.text): (_key(b.path), b.in_article) for b in blocks}
            looks = Counter((_key(b.path), b.in_article) for b in blocks)
            nodes.append((0, False, None, None))
            nodes += [(*path, n, None) for path, n in looks.items()]
            nodes += [(*path, None, text) for text, path in texts.items()]
            hosts.append(host)
            pages.append(_key(*(part for b in blocks for part in (b.path, b.text))))
            ends.append(len(nodes))
        columns = zip(*nodes, strict=True) if nodes else ((), (), (), ())
        types = {"path": pa.int64(), "in_article": pa.bool_(), "look": pa.int64(), "text": pa.int64()}
        tree = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tree)],
            ["host", "page", "nodes"],
        )


def site_noise(pages: DataFrame) -> DataFrame:
    """For each host the texts (with their paths) that most of its pages have, and others too unimportant to keep."""
    seen = (
        pages.select("host", "html")
        .mapInArrow(
            _observe, "host string, page long, nodes array<struct<path:long,in_article:boolean,look:long,text:long>>"
        )
        .dropDuplicates(["host", "page"])
        .select("host", F.inline("nodes"))
        .groupBy("host", "path", "in_article", "look", "text")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") >= LEAST_PAGES) | F.col("text").isNull())
    )
    path = fresh_path(pages.sparkSession, "site-tree")
    seen.write.parquet(path)
    seen = pages.sparkSession.read.parquet(path)
    sites = seen.filter("look is null and text is null").select("host", F.col("n").alias("pages")).filter(F.col("n") >= LEAST_PAGES)
    share = F.col("n") / F.col("pages")
    looks = (
        seen.filter("look is not null")
        .join(sites, "host")
        .groupBy("host", "path")
        .agg(F.sum(-share * F.log(share) / F.log("pages")).alias("look_importance"))
    )
    importance = TEXT_SHARE * -F.log(share) / F.log("pages") + (1 - TEXT_SHARE) * F.col("look_importance")
    common = share > COMMON_SHARE
    return (
        seen.filter("text is not null")
        .join(sites, "host")
        .join(looks, ["host", "path"])
        .filter(common | (~F.col("in_article") & (importance < LEAST_IMPORTANCE)))
        .groupBy("host")
        .agg(
            F.collect_set(F.when(common, F.col("text"))).alias("common"),
            F.collect_set(F.when(~common, F.col("text"))).alias("repeated"),
        )
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows of page_id, url and text, from rows of (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            columns = (batch.column(name).to_pylist() for name in ("html", "common", "repeated"))
            for html, common, repeated in zip(*columns, strict=True):
                texts.append(" ".join(block.text for block in page_blocks(html, set(common or ()), set(repeated or ()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    # A site's list is there once per salt, so that a large site is dealt to many tasks.
    noise = site_noise(pages).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = pages.withColumn("salt", F.pmod(F.hash("page_id", "url"), F.lit(SALTS)))
    judged = salted.join(noise, ["host", "salt"], "left").select("page_id", "url", "html", "common", "repeated")
    return judged.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
