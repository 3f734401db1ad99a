"""Main text of web pages, with what a site repeats on its pages removed.

Pages of one host are merged into a style tree: a node for each place in the layout, named by the tags
and classes above it. A branch whose content hardly differs between the host's pages has low entropy and
is a template. Pages with one text count once there, as copies of a page say nothing of its layout, and what
holds a page's article or lies in it is no template. Such branches are cut from every page, as are those whose tag, role or class says that
they are no article text; the latter also covers hosts with too few pages to judge.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlens.workdir import materialize

LEAST_PAGES = 8
LEAST_ENTROPY = 0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that make a branch of the layout, elements that only separate blocks, and those dropped.
_BRANCHES = set(
    "address article aside body details dialog div dl fieldset figure footer form head header main menu nav ol"
    " section table ul".split()
)
_BREAKS = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tr".split())
_DROPPED = set("aside dialog fieldset footer form head menu nav".split())
#: Words that mark menus, notices, adverts, comments and the like as a class, id or role.
_MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disclaimer footer header masthead menu nav navbar navigation newsletter"
    " notice notices notification pagination popup promo promoted related replies search share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that may stand beside them in such a name. Others change its sense, as in "has-sidebar" or "comments-open".
_BESIDE = set(
    "a area articles bar block bottom bottombar box btn button buttons col column container content desktop div"
    " fixed form global group icons inner item items left link links list main media message mobile outer overlay"
    " page panel posts primary region right row secondary section signup site slot sticky stories sub tags text"
    " top topbar unit wrap wrapper".split()
)
#: An element with such a name is dropped unless it holds this share of the article, or of a page without one.
WHOLE_TEXT = 0.9


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html, ...)``.

    Blocks are joined by one line feed, and white space inside a block is one space. Where a page has an
    ``article`` or ``main`` element, only text in it counts. NULL and empty pages have an empty text.
    Pages without a host in their ``url`` form one site. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    seen = rows.select("host", "html").mapInArrow(_branch_rows, "host string, branch string, content bigint, page bigint")
    alike = seen.distinct().groupBy("host", "branch", "content").count()
    spread = F.log(F.sum("count")) - F.sum(F.col("count") * F.log("count")) / F.sum("count")
    templates = (
        alike.groupBy("host", "branch")
        .agg(F.sum("count").alias("pages"), spread.alias("entropy"))
        .where((F.col("pages") >= LEAST_PAGES) & (F.col("entropy") < LEAST_ENTROPY * F.log("pages")))
        .groupBy("host")
        .agg(F.collect_set("branch").alias("templates"))
    )
    joined = rows.join(materialize(templates), "host", "left").select("page_id", "url", "html", "templates")
    schema = pages.select("page_id", "url").schema.add("text", T.StringType())
    return joined.mapInArrow(_text_rows, schema).withColumn("n_chars", F.length("text").cast("bigint"))


def _is_mark(name: str) -> bool:
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return bool(words & _MARKS) and words <= _MARKS | _BESIDE


def _sizes(blocks: list[tuple[str, tuple[int, ...]]]) -> Counter[int]:
    """Characters of text that each branch holds."""
    held: Counter[int] = Counter()
    for text, holders in blocks:
        for holder in holders:
            held[holder] += len(text)
    return held


class _Page:
    """Blocks of text in page order, each with the branches that hold it, as far as the page is read."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, tuple[int, ...]]] = []
        self.branches: list[tuple[str, str, bool]] = []
        marked: list[int] = []
        stack: list[int] = []
        parts: list[str] = []

        def close_block():
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.blocks.append((text, tuple(stack)))
            parts.clear()

        for token in _TOKEN.finditer(source):
            tag = (token[3] or "").lower()
            if tag in _BRANCHES:
                close_block()
                if not token[2]:
                    above = self.branches[stack[-1]][1] if stack else ""
                    names = " ".join(sorted(a or b or c for _, a, b, c in _NAMES.findall(token[4])))
                    inside = any(self.branches[i][0] in ("article", "main") for i in stack)
                    dropped = tag in _DROPPED or (tag == "header" and not inside)
                    if not dropped and tag not in ("body", "main") and any(map(_is_mark, names.lower().split())):
                        marked.append(len(self.branches))
                    self.branches.append((tag, f"{above}/{tag}.{names}", dropped))
                    stack.append(len(self.branches) - 1)
                elif any(self.branches[i][0] == tag for i in stack):
                    while self.branches[stack.pop()][0] != tag:
                        pass
            elif tag in _BREAKS:
                close_block()
            elif tag in ("br", "td", "th"):
                parts.append(" ")
            elif not tag and not token[1] and not token[0].startswith(("<!", "<?")):
                parts.append(token[0])
        close_block()
        if marked:
            self._drop(marked)

    def _drop(self, marked: list[int]) -> None:
        """Drop the branches ``marked`` by their names, except those around the article or the whole text."""
        blocks = [b for b in self.blocks if not any(self.branches[i][2] for i in b[1])]
        held = _sizes(blocks)
        main = [i for i in held if self.branches[i][0] in ("article", "main")]
        if main:
            longest = max(main, key=lambda i: held[i])
            blocks = [b for b in blocks if longest in b[1]]
            held = _sizes(blocks)
        whole = sum(len(text) for text, _ in blocks)
        for i in marked:
            if not whole or held[i] < WHOLE_TEXT * whole:
                self.branches[i] = (*self.branches[i][:2], True)

    def contents(self) -> Iterator[tuple[str, int]]:
        """Each branch that holds text, and a hash of all text below it."""
        below: dict[int, list[str]] = {}
        for text, holders in self.blocks:
            for holder in holders:
                below.setdefault(holder, []).append(text)
        for holder, texts in below.items():
            yield self.branches[holder][1], zlib.crc32("\n".join(texts).encode())

    def text(self, templates: set[str]) -> str:
        held = _sizes(self.blocks)
        main = {i for i in held if self.branches[i][0] in ("article", "main")}
        # The longest article is the page's own; shorter ones can be teasers that a site repeats.
        own = max((i for i in main if self.branches[i][0] == "article"), key=lambda i: held[i], default=None)
        kept = {i for i in held if self.branches[i][0] == "body"} | main
        for _, holders in self.blocks:
            if own in holders:
                kept.update(holders)
            elif own is None and main & set(holders):
                kept.update(holders[: max(holders.index(i) for i in main & set(holders))])
        bad = {i for i, b in enumerate(self.branches) if b[2] or (b[1] in templates and i not in kept)}
        return "\n".join(
            text for text, holders in self.blocks if not bad & set(holders) and (not main or main & set(holders))
        )


def _branch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, branches, contents, pages = [], [], [], []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = _Page(source.as_py())
            digest = blake2b(page.text(set()).encode(), digest_size=8).digest()
            for branch, content in page.contents():
                hosts.append(host)
                branches.append(branch)
                contents.append(content)
                pages.append(int.from_bytes(digest, "little", signed=True))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hosts, pa.string()),
                pa.array(branches, pa.string()),
                pa.array(contents, pa.int64()),
                pa.array(pages, pa.int64()),
            ],
            ["host", "branch", "content", "page"],
        )


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            _Page(source.as_py()).text(set(templates or ()))
            for source, templates in zip(batch.column(2), batch.column(3).to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )
