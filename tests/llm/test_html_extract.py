import re
import time
from html import unescape

import numpy as np
import pytest

from spendlake.llm.boosting import LEVELS, boost
from spendlake.llm.html_extract import describe, extract_pages, extracted_corpus, main_text, parse, train_extractor


def article_of(html):
    """The article's blocks, cut out by its tags."""
    html = re.search(r"<article>(.*?)(?:</article>|\Z)", html, re.S)
    if not html:
        return ""
    blocks = re.split(r"</?(?:h1|p)>", html[1])
    return "\n\n".join(x for x in (" ".join(unescape(re.sub(r"<[^>]*>", " " , re.sub(r"</?b>", "", b))).split()) for b in blocks) if x)


def test_articles_of_the_corpus(spark, small_tables):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{small_tables}/pages.parquet").collect()}
    found = {r.page_id: r for r in extracted_corpus(spark, small_tables).collect()}
    assert {i: r.text for i, r in found.items()} == {i: article_of(h) for i, h in html.items()}
    assert all(r.n_chars == len(r.text) for r in found.values())


@pytest.fixture(scope="module")
def trees(spark, small_tables):
    return train_extractor(spark.read.parquet(f"{small_tables}/pages.parquet"))


def extracted(html, trees):
    page = parse(html)
    return main_text(page, trees.log_odds(describe(page)))


LONG = "A made-up sentence, with a comma, that goes on for some time. " * 4


def test_parts_within_an_article_go(trees):
    html = f"""<body><header>Site</header><main><h1>Title &amp; more</h1><p>{LONG}<p>One<br>two &lt;b&gt;
      <aside>See also</aside><div class="ad-box">Buy</div><form><p>Name</p></form><script>if (a < b) "<p>"</script>
      <ul><li>First<li>Second</ul><section id="comments"><p>{LONG}</p></section><footer>By me</footer></main>"""
    assert extracted(html, trees) == f"Title & more\n\n{LONG.strip()}\n\nOne two <b>\n\nFirst\n\nSecond"


def test_pages_without_telling_names(trees):
    menu = "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8))
    html = f"<div><ul>{menu}</ul></div><div><h1>A title</h1>" + f"<p>{LONG}</p>" * 6 + "</div><div><a href='x'>Terms</a></div>"
    text = extracted(html, trees)
    assert text.count(LONG.strip()) == 6 and "Item 3" not in text


def test_broken_markup():
    texts = lambda html: [t for _, t in parse(html).texts]
    assert texts("a < b <p>c</b></div>d<!-- no") == ["a < b", "cd"]
    assert texts('<p title="x>y">z</p><p class=q\'>w</p></foot') == ["z", "w"]
    assert texts("<script>x") == texts("") == texts("<") [:0]
    assert texts("<b>in</b>line&nbsp;&eacute;&#x41; \n\t x") == ["inline éA x"]
    assert len(texts("<div>" * 5000 + "deep")) == 1


@pytest.mark.parametrize(
    "html",
    ["<div>" * 100_000 + "x", "<div>" * 50_000 + "</p>" * 50_000 + "x", "<ul><li>" + "<div>" * 50_000 + "<ul></ul><li>x" * 50_000, "<svg>" * 50_000 + "</math>" * 50_000],
    ids=["open", "stray ends", "items", "drawings"],
)
def test_time_grows_with_the_page(html):
    start = time.process_time()
    describe(parse(html))
    assert time.process_time() - start < 10


@pytest.mark.parametrize("n", [1, 30])
def test_tables_without_telling_names(spark, n):
    menu = "".join(f'<li><a href="/{i}">Punkt {i}</a></li>' for i in range(8))
    html = f"<body><div><ul>{menu}</ul></div><div class=inhalt><h1>A title</h1>" + f"<p>{LONG}</p>" * 5 + "</div><div><a href='x'>Impressum</a></div>"
    pages = spark.createDataFrame([(i, "u", html) for i in range(n)], "page_id long, url string, html string")
    for r in extract_pages(pages, train_extractor(pages)).collect():
        assert r.text.count(LONG.strip()) == 5 and "Punkt" not in r.text and "Impressum" not in r.text


def test_one_page_with_telling_names_changes_no_other(spark):
    """Also where that page is repeated more often than there are other pages."""
    menu = "".join(f'<li><a href="/{i}">Punkt {i}</a></li>' for i in range(8))
    plain = f"<body><div><ul>{menu}</ul></div><div class=inhalt><h1>Title %d</h1>" + f"<p>{LONG}</p>" * 5 + "</div><div><a href='x'>Impressum</a></div>"
    named = "<body><nav><p>Menu</p></nav><article><p>Short.</p></article>"
    html = [plain % i for i in range(30)] + [named] * 60
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.row.page_id: r.text for r in extract_pages(pages, train_extractor(pages, training_pages=40)).collect()}
    assert [found[i] for i in range(30)] == ["\n\n".join([f"Title {i}", *[LONG.strip()] * 5]) for i in range(30)]
    assert {found[i] for i in range(30, 90)} == {"Short."}


def test_elements_without_end_tags_hide_nothing():
    texts = lambda html: [t for _, t in parse(html).texts]
    assert texts('<p>a<svg class="x" /> b<math/> c</p><svg><path/><text>no</text></svg><p>d') == ["a b c", "d"]
    assert texts("<head><meta charset=utf-8><title>t</title><style>s</style><h1>a</h1><p>b") == ["a", "b"]


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    table = rng.integers(0, LEVELS, (4000, 5))
    answers = ((table[:, 1] > 7) ^ (table[:, 3] > 4)).astype(float)
    assert ((boost(table, answers).log_odds(table) > 0) == answers).mean() > 0.98


def test_odd_rows(spark, trees):
    rows = [(1, None, None), (1, None, None), (None, "u", ""), (2, "u", "<html><head><title>t</title></head></html>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    assert [r.text for r in extract_pages(pages, trees).collect()] == [""] * 4
    assert extract_pages(pages.limit(0), train_extractor(pages.limit(0))).count() == 0
