import hashlib
from collections import defaultdict

from spendlake.llm.exact_dedup import drop_exact_copies, exact_copies, exact_copy_corpus, repeated_cells, with_possible_copies


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def check(rows, copies):
    """Every row's group as found by a dictionary of texts."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256(lowered(text).encode()).digest()].append(i)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    expected = sorted(str((i, largest(ids), len(ids), d)) for d, ids in groups.items() for i in ids)
    found = copies.collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, bytes(r.digest))) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len({bytes(r.digest) for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_groups_equal_those_of_a_dictionary(spark):
    texts = ["The Cat", "the cat", "ÉTÉ", "été", "İ", "i", "", None, "the cat ", "STRASSE", "straße"]
    rows = [(n * 7 % 401, texts[n % 11] if n % 3 else f"only {n}") for n in range(400)]
    check(rows, exact_copies(spark.createDataFrame(rows, "doc_id long, text string")))


def test_a_group_that_holds_most_rows(spark):
    rows = [(n, "Again" if n % 3 else str(n // 2)) for n in range(5000)]
    check(rows, exact_copies(spark.createDataFrame(rows, "doc_id long, text string")))


def test_rows_without_copies_pass_the_filter(spark):
    digests = spark.range(20000).selectExpr("unhex(sha2(CAST(id % 19000 AS STRING), 256)) AS digest", "id")
    tested = with_possible_copies(digests, repeated_cells(digests, 1 << 15), 1 << 15)
    possible = {r.id for r in tested.where("possible").collect()}
    assert possible >= {*range(1000), *range(19000, 20000)}
    assert len(possible) < 3000


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "A b"), (5, "a B"), (3, "a b"), (2, "c"), (None, "C"), (None, "d")]
    left = drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(5, "a B"), (2, "c"), (None, "d")], key=str)


def test_odd_rows(odd_documents, no_documents):
    check([(r.doc_id, r.text) for r in odd_documents.collect()], exact_copies(odd_documents))
    left = drop_exact_copies(odd_documents)
    assert left.columns == odd_documents.columns
    assert left.count() == odd_documents.select("text").na.fill("").distinct().count()
    assert exact_copies(no_documents).count() == drop_exact_copies(no_documents).count() == 0


def test_corpus(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    found = exact_copy_corpus(spark, small_tables)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    digests = {r.doc_id: hashlib.sha256(lowered(r.text).encode()).hexdigest() for r in docs.collect()}
    assert {r.doc_id: r.text_sha256 for r in found.collect()} == digests
