"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template. Each page scores its containers by the running
text they hold and votes for the best ones, named by a path of tags and classes
without numbers. Spark sums the votes by host, and every page is then extracted from
the container its host agrees on; a page without that container uses its own best.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repflow.llm.corpus import read_table, stored

#: Elements that never hold article text.
DROPPED = set("""script style noscript template head title nav footer aside form button select
    textarea iframe svg canvas object dialog menu""".split())
#: Words in a class or id that mark menus, notices, adverts, reader comments and the like.
BOILERPLATE = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer header masthead menu modal nav navbar
    navigation newsletter notice notification pagination popup promo promoted recommended related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say nothing about the content of the element they name.
LAYOUT = set("""area block body bottom box button buttons col container content group inner item
    left links list main outer page post posts right row section site top wrap wrapper""".split())
READERS = {"comment", "comments", "disqus", "replies"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
    mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
CONTAINERS = set("article main section div td body".split())
#: Comments, elements whose content is no markup, tags, and declarations.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Doubt:
    """An element named like boilerplate, and what speaks for keeping it.

    At least half of a name's words must mark boilerplate, those on layout aside:
    ``comment-list`` does, ``comment-policy-story`` doesn't.
    """

    def __init__(self, attributes: str):
        self.words: set[str] = set()  # the words that mark boilerplate
        self.mixed = False            # has another name that marks none
        self.article = False          # holds an article that is no reader's comment
        self.chars = 0
        for m in NAMES.finditer(attributes):
            for name in (m[1] or m[2] or m[3] or "").lower().split():
                words = set(re.split(r"[^a-z]+", name)) - {""}
                marks = words & BOILERPLATE
                if marks and 2 * len(marks) >= len(words - LAYOUT):
                    self.words |= marks
                else:
                    self.mixed = True

    def dropped(self, chars: int, article: bool) -> bool:
        """Whether it goes, on a page with so much text, with or without an article."""
        most = self.mixed and not article and 2 * self.chars > chars
        return not self.article and (bool(self.words & READERS) or not most)


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's text blocks outside boilerplate, in order, each with its container path.

    A path lists the enclosing containers by tag and classes, digits left out. An element with
    a boilerplate name stays if it holds an article, or if it has other names too and holds
    most of the text of a page without articles.
    """
    out: list[tuple[tuple[str, ...], str, tuple[Doubt, ...]]] = []
    stack: list[tuple[str, bool, Doubt | None]] = []  # open elements; whether each drops its text
    doubts: list[Doubt] = []
    path: list[tuple[int, str]] = []    # open containers with their depth
    text: list[str] = []
    dropping = 0
    article = False

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            out.append((tuple(name for _, name in path), line, tuple(doubts)))
            for doubt in doubts:
                doubt.chars += len(line)
        text.clear()

    def close(depth: int) -> None:
        nonlocal dropping
        for _, dropped, doubt in stack[depth:]:
            dropping -= dropped
            if doubt:
                doubts.pop()
        del stack[depth:]
        while path and path[-1][0] >= depth:
            path.pop()

    end = 0
    for token in TOKEN.finditer(page):
        if not dropping:
            text.append(page[end : token.start()])
        end = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if not dropping:
            flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID or attributes.endswith("/") and tag in ("path", "rect", "circle"):
            continue
        if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag == "li":
            close(len(stack) - 1)  # these end where the next block starts
        doubt = Doubt(attributes)
        if tag == "article" and not dropping and not doubt.words & READERS:
            article = True
            for around in doubts:
                around.article = True
        titled = tag == "header" and any(name.startswith(("article", "main")) for _, name in path)
        dropped = (tag in DROPPED or tag == "header" and not titled
                   or bool(attributes) and bool(HIDDEN.search(attributes)))
        dropping += dropped
        if doubt.words and not titled and tag not in ("body", "article", "main", "html"):
            doubts.append(doubt)
        else:
            doubt = None
        if tag in CONTAINERS:
            m = CLASS.search(attributes or "")
            names = sorted(re.sub(r"\d+", "", m[1] or m[2] or m[3] or "").lower().split()) if m else []
            path.append((len(stack), ".".join([tag, *names])))
        stack.append((tag, dropped, doubt))
    if not dropping:
        text.append(page[end:])
        flush()
    chars = sum(len(line) for _, line, _ in out)
    return [(path, line) for path, line, around in out
            if not any(doubt.dropped(chars, article) for doubt in around)]


def container_scores(found: list[tuple[tuple[str, ...], str]]) -> dict[str, float]:
    """Score containers by the running text in them.

    A block gives its container one point for each character over 20, that container's
    parent half as much, and so on: the innermost container of all paragraphs wins.
    ``article`` and ``main`` count double. A ``section`` is a part of what holds it, so its
    parent gets as much as it does, unless that is the whole page.
    """
    score: dict[str, float] = defaultdict(float)
    for path, line in found:
        share = float(max(len(line) - 20, 1))
        for depth in range(len(path), 0, -1):
            named = path[depth - 1].startswith(("article", "main"))
            score[" ".join(path[:depth])] += share * (2 if named else 1)
            part = path[depth - 1].startswith("section") and not path[depth - 2].startswith("body")
            share /= 1 if part and depth > 1 else 2
    return score


def _best(score: dict[str, float]) -> str | None:
    return max(score, key=lambda p: (score[p], p)) if score else None


def main_text(page: str | None, agreed: str | None) -> str:
    """The blocks inside the agreed container, or inside the page's own best one."""
    found = blocks(page or "")
    named = [(" ".join(path) + " ", line) for path, line in found]
    for wanted in (agreed, _best(container_scores(found)), ""):
        if wanted is not None:
            lines = [line for path, line in named if path.startswith(wanted + " " * bool(wanted))]
            if lines:
                return "\n".join(lines)
    return ""


def host_of(url: str | None) -> str:
    """The host in lower case; '' if the address has none or can't be read."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line ends. NULL or empty pages give ''. Pages with a NULL or
    broken address vote as one host. Repeated rows each vote and are each returned; an empty
    table gives an empty one.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for url, page in zip(batch["url"], batch["html"]):
                score = container_scores(blocks(page or ""))
                total, host = sum(score.values()), host_of(url)
                for path, points in score.items():
                    votes[host, path] += points / total
            yield pd.DataFrame([(*k, v) for k, v in votes.items()], columns=["host", "path", "votes"])

    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    # One row per host. It is stored, so the planner knows its size: small tables go to
    # every task, larger ones are joined by host, where hosts with many pages are split.
    agreed = stored(
        pages.select("url", "html").mapInPandas(vote, "host string, path string, votes double")
        .groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
        .withColumn("rank", F.row_number().over(order)).where("rank = 1")
        .select("host", "path"), "host-paths")

    @F.pandas_udf("string")
    def host(urls: pd.Series) -> pd.Series:
        return urls.map(host_of)

    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, path) for page, path in zip(pages, paths)], dtype=object)

    return (pages.select("page_id", "url", "html", host("url").alias("host"))
            .join(agreed, "host", "left")
            .select("page_id", "url", extract("html", "path").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_pages(read_table(spark, data_dir, "pages"))
