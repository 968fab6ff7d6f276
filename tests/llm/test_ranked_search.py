import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spendlake.llm.ranked_search import Postings, ranked_documents, searched_corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plainly_ranked(docs, queries, best=10):
    """Every document scored for every query."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for name, text in queries:
        found = []
        for i, c in counted:
            m = 100 - 90 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) & c.keys()
            )
            if score:
                found.append((-score, i is None, i, score))
        out += [(name, rank, i, score) for rank, (*_, i, score) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:best], 1)]
    return out


def check(spark, docs, queries, **options):
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"), **options
    )
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plainly_ranked(docs, queries, options.get("best", 10))))


@pytest.fixture
def texts():
    rng = random.Random(7)
    words = [f"w{n}" for n in range(300)] + ["été", "ÉTÉ", "東京", "x_y"]
    common = [1 / (n + 1) for n in range(len(words))]
    return lambda most: " ".join(rng.choices(words, common, k=rng.randint(0, most)))


def test_every_score_and_tie(spark, texts):
    docs = [(n * 31 % 997, texts(60).upper() if n % 2 else texts(9)) for n in range(900)]
    queries = [(f"q{n}", texts(25)) for n in range(20)] + [("one", "w0"), ("tie", "W299 w298"), ("none", "absent"), ("blank", " - "), (None, "w5")]
    check(spark, docs, queries)
    check(spark, docs, queries[:5] * 2, best=3, block_bytes=100)


def test_many_blocks_give_the_same(spark, texts):
    queries = [(f"q{n}", texts(25)) for n in range(8)]
    check(spark, [(n, texts(40)) for n in range(600)], queries, block_postings=300)


def test_a_search_scores_few_documents():
    rng = np.random.default_rng(1)
    size = 20000
    lists = [np.flatnonzero(rng.random(size) < share) for share in (0.9, 0.5, 0.1, 0.001)]
    impacts = [rng.integers(1, top, len(held)) for top, held in zip((10, 50, 500, 5000), lists)]
    postings = Postings(np.repeat(np.arange(4), [len(x) for x in lists]), np.concatenate(lists), np.concatenate(impacts), size)
    scored, bounded = [], postings._bounded
    postings._bounded = lambda low, high: scored.append(len(low)) or bounded(low, high)
    docs, scores = postings.search(np.arange(4), 10, 1)
    total = sum(np.bincount(held, added, size) for held, added in zip(lists, impacts)).astype(int)
    best = np.lexsort((np.arange(size), -total))[:10]
    assert docs.tolist() == best.tolist() and scores.tolist() == total[best].tolist()
    assert sum(scored) < size / 20


def test_odd_rows(spark, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    check(spark, rows, [("a", "TEXT without"), ("b", "word5 STRASSE straße"), ("c", None), ("d", "")])
    queries = spark.createDataFrame([("a", "word5")], "item_id string, text string")
    assert ranked_documents(odd_documents, queries).count() == 2
    assert ranked_documents(no_documents, queries).count() == ranked_documents(odd_documents, queries.limit(0)).count() == 0


def test_corpus(spark, small_tables):
    rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_tables}/{name}.parquet").select(*name_columns[name]).collect()]
    name_columns = {"documents": ("doc_id", "text"), "benchmark": ("item_id", "text")}
    expected = plainly_ranked(rows("documents"), rows("benchmark"))
    assert sorted(map(tuple, searched_corpus(spark, small_tables).collect())) == sorted(expected)
