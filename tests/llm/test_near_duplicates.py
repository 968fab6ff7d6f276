import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from spendlake.llm.common import read_documents
from spendlake.llm.components import connected_components
from spendlake.llm.near_duplicates import (
    fingerprint,
    fingerprint_links,
    keep_first_of_group,
    near_duplicate_components,
    near_pairs,
)


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(values, radius):
    """Lowest position reachable from each value."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, v in enumerate(values):
        for j in range(i):
            if (v ^ values[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def flipped(value, bits, rng):
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [flipped(rng.choice(values), rng.randint(1, 7), rng) for _ in range(90)]
    near = np.unpackbits(near_pairs(np.array(values, np.uint64), radius).view(np.uint8), axis=1, bitorder="little")
    for i, a in enumerate(values):
        assert [j for j, b in enumerate(values) if j != i and (a ^ b).bit_count() <= radius] == np.flatnonzero(near[i]).tolist()


@pytest.mark.parametrize("tile", [16, 2048])
def test_links_join_the_same_groups_as_comparing_all(spark, tile):
    rng = random.Random(tile)
    values = {rng.getrandbits(64) for _ in range(100)} | {0, (1 << 64) - 1}
    for _ in range(400):  # chains of small steps, and a crowd around one value
        values.add(flipped(rng.choice(sorted(values)), rng.randint(1, 4), rng))
        values.add(flipped(0, rng.randint(1, 2), rng))
    values = sorted(values, key=lambda v: v - (v >> 63 << 64))
    rows = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(fingerprint_links(rows, 2, tile)).collect()}
    signed = [v - (v >> 63 << 64) for v in values]
    expected = groups_by_brute_force(values, 2)
    assert [roots.get(v, v) for v in signed] == [signed[i] for i in expected]


def test_documents_against_brute_force(spark, small_tables):
    docs = sorted((r.doc_id, r.text) for r in read_documents(spark, small_tables).collect())
    prints = [plain_fingerprint(t) for _, t in docs]
    found = {r.doc_id: r for r in near_duplicate_components(read_documents(spark, small_tables)).collect()}
    assert [found[i].fingerprint for i, _ in docs] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i, _ in docs] == [docs[g][0] for g in groups_by_brute_force(prints, 2)]


def test_one_of_each_group_stays(spark, odd_documents, no_documents):
    kept = keep_first_of_group(odd_documents)
    assert kept.columns == odd_documents.columns
    groups = near_duplicate_components(odd_documents).collect()
    assert len(groups) == odd_documents.count()
    assert {r.component_id for r in groups if r.fingerprint == "0" * 16} == {1}  # though one blank row has no id
    assert kept.count() == len({r.component_id if r.component_id is not None else r.fingerprint for r in groups})
    assert keep_first_of_group(no_documents).count() == near_duplicate_components(no_documents).count() == 0


def test_long_chains_become_one_component(spark):
    n = 300
    links = [(i, i + 1) for i in range(n)] + [(1000, 1001), (1001, 1000), (7, 7), (5, 6)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(1, n + 1)}, 1001: 1000}


def test_fingerprint_of_few_words():
    assert fingerprint(b" \t\n") == fingerprint(b"") == 0
    assert fingerprint(b"One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    assert Counter(f"{fingerprint('Ünder Öl'.encode()):064b}")["1"] > 0
