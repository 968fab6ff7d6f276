import hashlib
import re
import tracemalloc

import pytest

from spendlake.llm.common import read_benchmark, read_documents
from spendlake.llm.decontaminate import WindowSet, benchmark_hits, contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_report(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, 0 < len(w) <= 20 * len(hit)))
    return sorted(out, key=str)


def test_report_against_brute_force(spark, small_tables):
    docs, items = read_documents(spark, small_tables), read_benchmark(spark, small_tables)
    expected = plain_report([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert any(r[5] for r in expected)
    assert sorted(map(tuple, contamination_report(docs, items).collect()), key=str) == expected


@pytest.fixture(scope="module")
def quoted(spark):
    # Made-up benchmark items and documents that quote them.
    item = " ".join(f"q{i}" for i in range(20))
    items = [(1, item), (2, "Paris, of course"), (10, item), (3, None), (None, "lone answer"), (4, "--")]
    docs = [
        (1, f"before {item.upper()} after"),
        (2, "It is PARIS of Course!"),
        (3, " ".join(f"q{i}" for i in range(12))),
        (4, "paris of " + "other things " * 40),
        (5, "x " * 60 + "paris of course"),
        (6, "lone answer"),
        (7, None),
        (7, None),
    ]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def test_verdicts(quoted):
    found = {r.doc_id: r for r in contamination_report(*quoted).collect()}
    assert [found[i].n_hit for i in range(1, 8)] == [20, 3, 0, 0, 3, 2, 0]
    assert [found[i].n_items for i in range(1, 8)] == [2, 1, 0, 0, 1, 0, 0]
    assert found[1].items_sha256 == hashlib.sha256(b"1,10").hexdigest()
    assert sorted(r.doc_id for r in drop_contaminated(*quoted).collect()) == [3, 4, 5, 7, 7]


def test_benchmark_in_blocks_gives_the_same(quoted):
    docs, items = quoted
    whole = benchmark_hits(docs, items).collect()
    assert sorted(map(str, benchmark_hits(docs, items, block_bytes=30).collect())) == sorted(map(str, whole))


def test_windows_take_little_more_memory_than_the_text():
    items = [(str(i), b" ".join(b"word%d" % (i * k % 99991) for k in range(200))) for i in range(1000)]
    tracemalloc.start()
    WindowSet(items, 13).windows
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 12 * sum(len(text) for _, text in items)


def test_odd_rows(odd_documents, no_documents, quoted):
    kept = drop_contaminated(odd_documents, quoted[1])
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    assert drop_contaminated(odd_documents, quoted[1].limit(0)).count() == odd_documents.count()
    assert drop_contaminated(no_documents, quoted[1]).count() == 0
