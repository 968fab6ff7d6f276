from collections import Counter, defaultdict

import pytest

from spendlake.llm.common import read_documents
from spendlake.llm.sharding import shard_documents


def by_shard(rows, shards=8):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    return sizes


def test_documents_keep_their_copies(spark, small_tables):
    docs = read_documents(spark, small_tables)
    rows = shard_documents(docs).collect()
    assert sum(by_shard(rows)) == docs.count()
    shards = defaultdict(set)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 1
        shards[texts[r.doc_id]].add(r.shard)
    copies = {t for t, n in Counter(texts.values()).items() if n > 1}
    assert copies and all(len(shards[t]) == 1 for t in copies)


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_a_group_larger_than_a_shard_fills_few(spark, share):
    n = 8000
    texts = [("same" if i < share * n else f"pair {i // 2}" if i % 10 < 6 else f"alone {i}",) for i in range(n)]
    docs = spark.createDataFrame([(i, t) for i, (t,) in enumerate(texts)], "doc_id long, text string")
    rows = shard_documents(docs).collect()
    by_shard(rows)
    held = defaultdict(Counter)
    for r in rows:
        held[texts[r.doc_id][0]][r.shard] += 1
    if share < 1:  # three shards hold almost all of it
        assert sum(n for _, n in held["same"].most_common(3)) > 0.9 * share * n
    pairs = [c for t, c in held.items() if t.startswith("pair") and c.total() > 1]
    assert sum(len(c) > 1 for c in pairs) <= 0.05 * len(pairs)


def test_copies_meet_when_every_text_occurs_twice(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(16_000)], "doc_id long, text string")
    rows = shard_documents(docs).collect()
    by_shard(rows)
    shards = defaultdict(set)
    for r in rows:
        shards[r.doc_id // 2].add(r.shard)
    assert sum(len(s) == 1 for s in shards.values()) > 0.95 * len(shards)


def test_odd_rows(odd_documents, no_documents):
    rows = shard_documents(odd_documents, 3).collect()
    assert sum(by_shard(rows, 3)) == odd_documents.count()
    assert {r.size for r in rows if r.doc_id == 1} == {1}
    assert shard_documents(no_documents).count() == 0
