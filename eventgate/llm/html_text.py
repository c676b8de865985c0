"""Main text of web pages, found by a vote of each host's pages.

Every page is parsed once into containers (``article``, ``div.content`` and so on).  A
container's score is its text outside links, less the text inside them, without menus,
adverts and other surroundings.  The best container votes for its generalised path: tag
and classes from the root down, digits removed.  Spark sums the votes by host, and every
page is read again with the path that won on its host.  A page with clearly less text at
that path than in its own best container uses the latter.

The text keeps page order.  White space inside a block becomes one space and blocks are
joined by one space.  A null or empty page gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.storage import read_table, stored
from eventgate.llm.url_filter import url_host

#: Elements whose content isn't text of the page.
UNREAD = frozenset("head title script style noscript template button select textarea input iframe svg canvas object".split())
#: Elements beside the article, unless they hold most of the page's text.
SURROUNDINGS = frozenset("nav header footer aside form menu dialog".split())
#: Names in a class, id or role that mark menus, notices, adverts and reader comments.
MARKS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar aside cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup share sharing social related recommended comment comments reply replies disqus widget toolbar pagination pager login search complementary contentinfo".split())
#: Words that a marking name may have besides, as in ``site-footer``.  With any other word, as in
#: ``has-sidebar`` or ``text-widget``, a name tells of the layout or of a part of the article.
PLACES = frozenset("site main area box block bar list wrap wrapper section top bottom links buttons icons posts articles form".split())
#: Reader comments often outweigh a short article.
COMMENTS = frozenset("comment comments reply replies disqus".split())
#: Elements inside a line of text; every other element ends the block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element that the start of another one closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("main article section div td".split())
#: Every page begins here, as the tags of html and body may be left out.
ROOT = "/html/body"
#: Elements of the head; the start of any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("title style script noscript template meta link base".split())
#: A page is read with its host's path if that holds this part of the text in the page's own article.
NEAR = 0.9
#: Broadcast the winning paths only up to so many hosts; beyond, they are joined by host.
BROADCAST_HOSTS = 100_000


@lru_cache(10_000)
def _marking_words(names: str) -> frozenset[str]:
    """Words by which any of the names marks an element as surroundings."""
    found: set[str] = set()
    for name in names.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words <= MARKS | PLACES:
            found |= words & MARKS
    return frozenset(found)


def _rank(path: str) -> int:
    """2 inside an article element, 1 inside a main element, else 0."""
    tags = {step.partition(".")[0] for step in path.split("/")}
    return 2 if "article" in tags else int("main" in tags)


class _Page(HTMLParser):
    """Text blocks of a page, each with the containers around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = [("", ROOT, 0)]  # tag, path of the innermost container, place in ``marked`` or -1 if unread
        self.marked: list[tuple[int, int, bool]] = [(0, 0, False)]  # of elements marked as surroundings: the one around it, rank, comments
        self.rank = 0  # the highest outside marked elements
        self.block: list[tuple[int, bool, str]] = []
        self.parts: list[tuple[str, list[tuple[int, bool, str]]]] = []
        self.blocks: list[tuple[str, str]] = []
        self.linked: dict[str, int] = {}
        self.links = 0

    def end_block(self) -> None:
        if self.block:
            self.parts.append((self.open[-1][1], self.block))
            self.block = []

    def _kept(self) -> list[bool]:
        """Which marked elements stay: those with most of the page's text outside links.

        An advert beside a short article doesn't, nor do comments while there is other text.
        """
        held = [0] * len(self.marked)
        for _, block in self.parts:
            for mark, linked, data in block:
                if not linked:
                    held[mark] += len(data.strip())
        for i in range(len(held) - 1, 0, -1):
            held[self.marked[i][0]] += held[i]
        kept = [True]
        for (around, rank, comments), size in zip(self.marked[1:], held[1:]):
            kept.append(kept[around] and rank >= self.rank and (size == held[0] > 0 if comments else 2 * size > held[0]))
        return kept

    def finish(self) -> None:
        """Put together the blocks when all of the page has been read."""
        self.end_block()
        kept = self._kept()
        for path, block in self.parts:
            if text := " ".join("".join(data for mark, _, data in block if kept[mark]).split()):
                self.blocks.append((path, text))
                if linked := sum(len(data) for mark, linked, data in block if linked and kept[mark]):
                    self.linked[path] = self.linked.get(path, 0) + linked

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in VOID:
            return
        if tag in CLOSES:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in CLOSES[tag]:
                    self._close(i)
                    break
                if self.open[i][0] in CONTAINERS or self.open[i][0] in ("ul", "ol", "dl", "table"):
                    break
        named = dict(attrs)
        if tag == "a":
            # A link ends where the next anchor begins; one without an address is only a place.
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == "a":
                    del self.open[i]
                    self.links -= 1
                    break
            if "href" not in named:
                return
        _, path, mark = self.open[-1]
        if tag in CONTAINERS:
            path += "/" + ".".join([tag, *sorted(set(re.findall(r"[a-z]+", (named.get("class") or "").lower())))])
        self.links += tag == "a"
        if tag in UNREAD:
            mark = -1
        elif mark >= 0 and tag not in ("html", "body"):
            words = _marking_words(" ".join(named.get(k) or "" for k in ("class", "id", "role"))) if attrs else frozenset()
            if words or tag in SURROUNDINGS:
                self.marked.append((mark, _rank(path), not words.isdisjoint(COMMENTS)))
                mark = len(self.marked) - 1
            elif not mark and tag in ("article", "main"):
                self.rank = max(self.rank, _rank(path))
        self.open.append((tag, path, mark))

    def _close(self, i: int) -> None:
        """Close an open element and all within it, links included."""
        self.links -= sum(x[0] == "a" for x in self.open[i:])
        del self.open[i:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break

    def handle_data(self, data: str) -> None:
        mark = self.open[-1][2]
        if mark >= 0:
            self.block.append((mark, self.links > 0, data))


def parse_page(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page.finish()
    return page


def _whole_article(page: _Page, path: str, own: dict[str, int]) -> str:
    """The path, or one further out that holds the rest of the article.

    That is the outermost article element, else main.  Containers around an article up to
    main, or any if there is neither, count while what they add is mostly text outside links
    and no other article.  Boxes that lie beside the article in the body itself aren't part
    of it, unless the body has text of its own.
    """
    steps = path.split("/")
    tags = [step.partition(".")[0] for step in steps]
    last = 1
    for tag in ("article", "main"):
        if tag in tags:
            steps = steps[: tags.index(tag) + 1]
            path, last = "/".join(steps), tags.index("main") if "main" in tags else len(steps)
            break
    for end in range(len(steps) - 1, last, -1):
        outer = "/".join(steps[:end])
        added = [p for p in own if (p == outer or p.startswith(outer + "/")) and p != path and not p.startswith(path + "/")]
        if not added:
            continue
        if sum(own[p] - 2 * page.linked.get(p, 0) for p in added) <= 0 or any(_rank(p) == 2 for p in added):
            break
        if outer == ROOT and outer not in own:
            break
        path = outer
    return path


def best_path(page: _Page) -> tuple[str, int]:
    """Path of the article, and the score of the container by which it was found.

    Text counts for its own container in full and for those further out by a tenth less
    at each step, so the closest container around most of the text wins.  The article is
    that container with what belongs to it further out.
    """
    scores: dict[str, float] = {}
    own: dict[str, int] = {}
    for path, text in page.blocks:
        own[path] = own.get(path, 0) + len(text)
    for path in own:
        left = max(0, own[path] - 2 * page.linked.get(path, 0))
        at, weight = path, 1.0
        while at:
            scores[at] = scores.get(at, 0.0) + weight * left
            at, weight = at.rpartition("/")[0], weight * 0.9
    path, score = max(((p, int(s)) for p, s in scores.items()), key=lambda x: (x[1], x[0]), default=("", 0))
    return _whole_article(page, path, own), score


def text_at(page: _Page, path: str | None) -> str:
    """Blocks inside the path, in page order; those of the page's own article if the path holds clearly less text."""
    def inside(path: str) -> tuple[list[str], int]:
        found = [(at, text) for at, text in page.blocks if at == path or at.startswith(path + "/")]
        return [text for _, text in found], sum(len(text) for _, text in found) - 2 * sum(page.linked.get(at, 0) for at in {at for at, _ in found})

    best = best_path(page)[0]
    own, most = inside(best)
    if path and path != best:
        shared, size = inside(path)
        if shared and size >= NEAR * most:
            return " ".join(shared)
    return " ".join(own)


@F.pandas_udf(T.StructType([T.StructField("path", T.StringType()), T.StructField("score", T.LongType())]))
def _vote(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for htmls in pages:
        yield pd.DataFrame([best_path(parse_page(h)) for h in htmls], columns=["path", "score"])


@F.pandas_udf(T.StringType())
def _read(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for htmls, paths in pages:
        yield pd.Series([text_at(parse_page(h), p) for h, p in zip(htmls, paths)], dtype=object)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The path with the most votes of each host: ``host, path``.  A page's vote weighs as the logarithm of its score."""
    votes = pages.select(url_host(F.col(url_col)).alias("host"), _vote(html_col).alias("vote")).where("vote.score > 0")
    sums = votes.groupBy("host", "vote.path").agg(F.sum(F.round(F.log1p("vote.score"), 3).cast("decimal(20,3)")).alias("votes"))
    return sums.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Adds ``main_text``, the article's text, to every page."""
    paths = stored(host_paths(pages, url_col, html_col), "host-paths").select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    rows = pages.drop("main_text").withColumn("_host", url_host(F.col(url_col)))
    if paths.count() <= BROADCAST_HOSTS:
        return rows.join(F.broadcast(paths), "_host", "left").withColumn("main_text", _read(html_col, "_path")).drop("_host", "_path")
    # A host may have a third of all pages, so its pages go to 64 tasks.
    spread = paths.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(63))))
    return (
        rows.withColumn("_part", F.pmod(F.xxhash64(url_col, html_col), F.lit(64)).cast("int"))
        .join(spread, ["_host", "_part"], "left").withColumn("main_text", _read(html_col, "_path")).drop("_host", "_path", "_part")
    )


def page_texts(spark, folder: str) -> DataFrame:
    """The article in every row of ``pages`` and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
