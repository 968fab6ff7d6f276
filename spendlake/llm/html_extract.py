"""Extracts the main text of web pages with boosted trees over their elements.

Each page becomes a tree of block elements. An element is described by how
dense the text below it is, how much of it is links, its depth, its siblings,
and what its tag and attributes and those of the elements around it are called.
Boosted trees give each element the odds of being part of the article. They
learn from pages that say so themselves (article, nav, a class named sidebar).
Every example is also given with its names blanked, so that pages without such
names are judged by density and position, and with the looks of another
element, so that names count for more than looks. A page that does not name its
article gives examples by its structure: the element with most text in
paragraphs that are not mainly links is the article.

Decoding goes by the hierarchy: an element counts only inside elements that
count, and those are kept whose odds, together with the best of what they hold,
speak for them. An article can thus lose an advert in it, but nothing is taken
from inside a menu.

The trees are fitted on at most `training_pages` different pages and
TRAINING_ELEMENTS examples from them, both even samples by hash; every page is
extracted, whole. Null, empty and text-free pages give an empty
text. Repeated rows get equal texts. Unclosed, truncated and wrongly nested
markup is fine. An empty table gives an empty result. Other columns are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.boosting import LEVELS, Trees, boost
from spendlake.llm.common import even_sample, saved

TRAINING_PAGES = 2000
TRAINING_ELEMENTS = 500_000
# Tasks that the sampled pages are parsed in.
TRAINING_TASKS = 32

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements that hold no readable text of the page.
UNREAD = frozenset("script style template noscript title textarea iframe svg math canvas object select button head".split())
# All that can stand in a head; any other element ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noscript script style template title".split())
RAW = frozenset("script style title textarea noscript iframe".split())  # markup in them is text
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol optgroup option p pre search section summary "
    "table caption colgroup tbody td tfoot th thead tr ul".split()
)
# Opening one of these ends an open one of the same group, up to its container.
SIBLINGS = {t: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",), ("tbody", "thead", "tfoot")) for t in group}
CONTAINERS = frozenset("ul ol menu dl table select body html".split())

# What tags and attributes call the article, and what they call everything else.
ARTICLE = frozenset("article main articlebody articletext post entry story content".split())
ASIDE = frozenset(
    "nav navigation menu menubar header banner masthead footer contentinfo copyright aside sidebar complementary widget "
    "ad ads advert adverts advertisement sponsor sponsored promo promotion notice notices alert cookie cookies consent gdpr "
    "popup modal overlay newsletter subscribe signup login form search share sharing social follow related recommended "
    "breadcrumb breadcrumbs pagination pager comment comments reply replies disqus respond tags hidden toolbar skip".split()
)
PARAGRAPHS = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 li dt dd td th figcaption".split())

FEATURES = ("article", "aside", "in_article", "in_aside", "paragraph", "text", "density", "links", "stops", "depth", "siblings", "alike", "position")
NAMED = tuple(map(FEATURES.index, ("article", "aside", "in_article", "in_aside")))


class Page(NamedTuple):
    """A page's block elements in order, and its texts with the element each stands in."""

    parents: list[int]
    tags: list[str]
    kinds: list[int]  # 1 named like an article, -1 named like something else
    links: list[int]  # characters of link text right in the element
    texts: list[tuple[int, str]]


class OpenElements:
    """The open elements from the outermost in, and where those of each tag stand among them.

    Finding the innermost one of a tag takes the same time however many are open.
    """

    def __init__(self):
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.containers: list[int] = []

    def open(self, tag: str) -> None:
        if tag in CONTAINERS:
            self.containers.append(len(self.tags))
        self.places[tag].append(len(self.tags))
        self.tags.append(tag)

    def innermost(self, tag: str) -> int:
        """The place of the innermost open element of a tag, or -1."""
        return self.places[tag][-1] if self.places[tag] else -1

    def close_from(self, place: int) -> None:
        while len(self.tags) > place:
            tag = self.tags.pop()
            self.places[tag].pop()
            if tag in CONTAINERS:
                self.containers.pop()


def parse(html: str) -> Page:
    page = Page([-1], ["html"], [0], [0], [])
    opened, unread, in_link, said, at = [0], 0, 0, [], 0
    blocks, skipped = OpenElements(), OpenElements()

    def end_text():
        text = " ".join(unescape("".join(said)).split())
        if text:
            page.texts.append((opened[-1], text))
        said.clear()

    def say(text):
        if text and not unread:
            said.append(text)
            if in_link:
                page.links[opened[-1]] += len(text)

    def close_from(place):
        blocks.close_from(place)
        del opened[place + 1 :]  # the page itself comes first and stays open

    def close(tags):
        """Ends the innermost open element of these tags, if no container is in between."""
        place = max(map(blocks.innermost, tags))
        if place >= 0 and (not blocks.containers or place >= blocks.containers[-1]):
            close_from(place)

    while m := MARKUP.search(html, at):
        say(html[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if skipped.tags == ["head"] and not m[1] and tag not in IN_HEAD:
            skipped.close_from(0)
            unread = 0
        if m[1]:
            if skipped.innermost(tag) >= 0:
                skipped.close_from(skipped.innermost(tag))
                unread = len(skipped.tags)
            elif tag == "a":
                in_link = 0
            elif tag in BLOCKS and not unread and blocks.innermost(tag) >= 0:
                end_text()
                close_from(blocks.innermost(tag))
        elif tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
            skipped.open(tag)
            unread = len(skipped.tags)
        elif tag in ("svg", "math") and m[3].endswith("/"):
            pass  # these two can close themselves
        elif tag in UNREAD:
            skipped.open(tag)
            unread = len(skipped.tags)
        elif tag == "body":
            skipped.close_from(0)
            unread = 0
        elif tag == "br":
            say(" ")
        elif tag == "a":
            in_link = 1
        elif tag in BLOCKS and not unread:
            end_text()
            close({"p"})
            if tag in SIBLINGS:
                close(SIBLINGS[tag])
            if tag not in VOID:
                names = {part.lower() for found in NAMES.findall(m[3]) for word in found for part in [*NAME_PARTS.findall(word), *word.split()]}
                page.parents.append(opened[-1])
                page.tags.append(tag)
                page.kinds.append(-1 if {tag, *names} & ASIDE or HIDDEN.search(m[3]) else 1 if {tag, *names} & ARTICLE else 0)
                page.links.append(0)
                opened.append(len(page.tags) - 1)
                blocks.open(tag)
    say(html[at:])
    end_text()
    return page


def describe(page: Page) -> np.ndarray:
    """One row of features per element."""
    n = len(page.tags)
    text, stops, linked, inner = [0] * n, [0] * n, list(page.links), [1] * n
    for at, t in page.texts:
        text[at] += len(t)
        stops[at] += t.count(".") + t.count(",")
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        text[p] += text[i]
        stops[p] += stops[i]
        linked[p] += linked[i]
        inner[p] += inner[i]
    depth, in_article, in_aside = [0] * n, [0] * n, [0] * n
    siblings: list[dict[str, int]] = [{} for _ in range(n)]
    place = [0] * n
    for i in range(1, n):
        p = page.parents[i]
        depth[i] = depth[p] + 1
        in_aside[i] = in_aside[p] or page.kinds[i] < 0
        in_article[i] = not in_aside[i] and (in_article[p] or page.kinds[i] > 0)
        place[i] = sum(siblings[p].values())
        siblings[p][page.tags[i]] = siblings[p].get(page.tags[i], 0) + 1
    size = lambda x: min(int(x).bit_length(), LEVELS - 1)
    share = lambda a, b: min(int(8 * a / max(b, 1)), 8)
    rows = np.zeros((n, len(FEATURES)), np.int64)
    for i in range(n):
        around = siblings[page.parents[i]] if i else {}
        count = sum(around.values())
        rows[i] = (
            page.kinds[i] > 0, page.kinds[i] < 0, in_article[i], in_aside[i], page.tags[i] in PARAGRAPHS,
            size(text[i]), size(text[i] / inner[i]), share(linked[i], text[i]), share(20 * stops[i], text[i]),
            min(depth[i], LEVELS - 1), size(count), share(around.get(page.tags[i], 0), count), share(place[i], count),
        )
    return rows


def named_examples(page: Page, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements of a page that names its article, and whether they belong to it."""
    in_article, in_aside = rows[:, NAMED[2]] > 0, rows[:, NAMED[3]] > 0
    told = in_article | in_aside
    blank = rows.copy()
    blank[:, NAMED] = 0
    moved = np.roll(rows, len(rows) // 2, axis=0)
    moved[:, NAMED] = rows[:, NAMED]
    return np.concatenate([rows[told], blank[told], moved[told]]), np.tile(in_article[told], 3)


def structural_examples(page: Page, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements of any page, and whether they belong to the part with most running text."""
    # Half of the text or more is links, or a name says that it is something else.
    aside = (rows[:, FEATURES.index("links")] >= 4) | (rows[:, NAMED[3]] > 0)
    held = np.zeros(len(rows))
    for at, text in page.texts:
        if not aside[at]:
            held[page.parents[at] if at and page.tags[at] in PARAGRAPHS else at] += len(text)
    if not held.any():
        return rows[:0], np.zeros(0, bool)
    top = int(held.argmax())
    inside, told = np.zeros(len(rows), bool), np.ones(len(rows), bool)
    for i in range(top, len(rows)):
        inside[i] = i == top or i > top and inside[page.parents[i]] and not aside[i]
    above = page.parents[top]
    while above >= 0:  # what holds the article holds other things too
        told[above] = False
        above = page.parents[above]
    return rows[told], inside[told]


def examples(html: str) -> tuple[np.ndarray, np.ndarray]:
    """What a page teaches: elements, and whether they belong to its article."""
    page = parse(html)
    rows = describe(page)
    return (named_examples if rows[:, NAMED[2]].any() else structural_examples)(page, rows)


def main_text(page: Page, odds: np.ndarray) -> str:
    """The texts of the elements that count, an empty line between blocks."""
    worth = odds.copy()
    for i in range(len(worth) - 1, 0, -1):
        worth[page.parents[i]] += max(worth[i], 0.0)
    counts = [True] * len(worth)
    for i in range(1, len(worth)):
        counts[i] = counts[page.parents[i]] and worth[i] > 0
    return "\n\n".join(text for at, text in page.texts if counts[at] and (at or odds[0] > 0))


def train_extractor(pages: DataFrame, training_pages: int = TRAINING_PAGES, html_col: str = "html") -> Trees:
    """The trees, from pages of the table that name their article and from the structure of the others."""
    html = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))
    sample = even_sample(html, "html", training_pages, distinct=True).repartition(TRAINING_TASKS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (h.as_py() for b in batches for h in b.column(0)):
            table, answers = examples(page)
            places = (crc32(page.encode("utf-8", "replace")) << 31) + np.arange(len(table))
            yield pa.RecordBatch.from_arrays(
                [pa.array(places), pa.array(list(table), pa.list_(pa.int64())), pa.array(answers.astype(float))], ["place", "features", "answer"]
            )

    told = saved(sample.mapInArrow(learn, "place long, features array<long>, answer double"), "examples")
    found = even_sample(told, "place", TRAINING_ELEMENTS).toArrow()
    table = pc.list_flatten(found.column("features")).to_numpy().reshape(-1, len(FEATURES))
    return boost(table, found.column("answer").to_numpy())


def extract_pages(pages: DataFrame, trees: Trees, html_col: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """(row, text): the columns `carry` and the main text of every page."""
    rows = pages.select(F.struct(*carry).alias("row"), F.coalesce(html_col, F.lit("")).alias("text"))
    model = pages.sparkSession.sparkContext.broadcast(trees)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                parsed = [parse(h.as_py()) for h in part.column(1)]
                odds = model.value.log_odds(np.concatenate(list(map(describe, parsed))))
                ends = np.cumsum([len(p.tags) for p in parsed])
                texts = [main_text(p, o) for p, o in zip(parsed, np.split(odds, ends[:-1]))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(extract, rows.schema)


def extracted_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page in `pages`."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract_pages(pages, train_extractor(pages)).select("row.*", "text", F.length("text").cast("long").alias("n_chars"))
