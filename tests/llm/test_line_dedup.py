import random

import pytest

from spendlake.llm.line_dedup import drop_repeated_passages, passages_removed


def prose(rng, words):
    """Made-up words, so that no line occurs twice by chance."""
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(words))


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(3)
    one_line = prose(rng, 60)
    several = "\n".join(prose(rng, 12) for _ in range(6))
    listed = "\n".join(prose(rng, 3) for _ in range(40))
    return rng, one_line, several, listed


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_repeats_go_from_all_but_the_first_document(spark, passages):
    rng, one_line, several, _ = passages
    a, b, c, d = (prose(rng, 20) for _ in range(4))
    docs = {1: f"{a}\n{one_line}\n{b}", 2: f"{one_line}\n{c}", 3: f"{c}x\n{several}\n{d}", 4: f"{b}x\n{several}", 5: f"{a}x\n{one_line}"}
    left = texts(drop_repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string")))
    assert left == {1: docs[1], 2: c, 3: docs[3], 4: f"{b}x", 5: f"{a}x"}


def test_shifted_lists_of_short_lines_lose_their_common_part(spark, passages):
    rng, _, _, listed = passages
    docs = [(1, f"{prose(rng, 2)}\n{listed}\n{prose(rng, 2)}"), (2, f"{prose(rng, 2)}\n{prose(rng, 3)}\n{prose(rng, 1)}\n{listed}")]
    left = texts(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")))
    assert left[1] == docs[0][1]
    assert left[2].split("\n")[:3] == docs[1][1].split("\n")[:3]
    assert len(set(left[2].split("\n")) & set(listed.split("\n"))) < 20


def test_short_repeats_and_repeats_within_a_document_stay(spark, passages):
    rng, one_line, _, _ = passages
    greeting = prose(rng, 13)
    docs = [(i, f"{greeting}\n{prose(rng, 30)}") for i in range(20)] + [(50, f"{one_line}\n{prose(rng, 9)}\n{one_line}")]
    assert texts(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))) == dict(docs)


def test_nothing_is_lost_from_the_corpus(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    before, after = docs.collect(), passages_removed(docs).collect()
    assert len(before) == len(after)
    lines = lambda rows: {line for r in rows for line in r.text.split("\n") if line}
    assert lines(after) == lines(before)
    assert any(r.lines_removed for r in after)
    whole = {r.doc_id: r.text for r in before}
    for r in after:
        lost = {n for x in r.removed for n in range(x.first_line, x.first_line + x.lines)}
        assert r.text == "\n".join(x for n, x in enumerate(whole[r.doc_id].split("\n")) if n not in lost)


def test_odd_rows(spark, odd_documents, no_documents, passages):
    left = drop_repeated_passages(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, odd_documents.collect()))
    assert drop_repeated_passages(no_documents).count() == 0
    docs = [(None, passages[1]), (1, passages[1]), (2, f"\n\n{passages[1]}\n\n")]
    assert texts(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))) == {None: "", 1: passages[1], 2: "\n"}


def after_cutting(spark, first, second):
    """What is left of the second text."""
    return texts(drop_repeated_passages(spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")))[2]


def test_paragraphs_before_differing_headings_go(spark):
    rng = random.Random(4)
    shared = [prose(rng, 100) for _ in range(12)]
    text = lambda: "\n\n".join(part for paragraph in shared for part in (paragraph, prose(rng, 2)))
    left = after_cutting(spark, text(), text())
    assert not any(paragraph in left for paragraph in shared)
    assert len(left.split()) == 24


def test_passages_of_short_lines_go_whole(spark):
    rng = random.Random(5)
    around = lambda: "\n".join(prose(rng, 5) for _ in range(6))
    docs, expected = [], {}
    for n, words in enumerate([1, 5, 7] * 20):
        shared = "\n".join(prose(rng, words) for _ in range(50 // words + 1))
        before, after = around(), around()
        docs += [(n, f"{around()}\n{shared}\n{around()}"), (100 + n, f"{before}\n{shared}\n{after}")]
        expected |= {n: docs[-2][1], 100 + n: f"{before}\n{after}"}
    assert texts(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))) == expected


def test_words_may_be_parted_by_tabs(spark):
    rng = random.Random(6)
    table = "\n".join(prose(rng, 8).replace(" ", "\t") for _ in range(10))
    assert after_cutting(spark, f"{prose(rng, 9)}\n{table}", f"one\n{table}\ntwo") == "one\ntwo"


def plain_cut(first, second):
    """`second` without the longest runs of lines that `first` has too, found by comparing every pair of lines."""
    one, two = [[(n, x) for n, x in enumerate(t.split("\n")) if x.split()] for t in (first, second)]
    gone = set()
    for i in range(len(one)):
        for j in range(len(two)):
            if i and j and one[i - 1][1] == two[j - 1][1]:
                continue
            n = 0
            while i + n < len(one) and j + n < len(two) and one[i + n][1] == two[j + n][1]:
                n += 1
            if sum(len(x.split()) for _, x in two[j : j + n]) > 50:
                stop = two[j + n][0] if j + n < len(two) else len(second.split("\n"))
                gone |= set(range(two[j][0], stop))
    return "\n".join(x for n, x in enumerate(second.split("\n")) if n not in gone)


def test_against_comparing_every_pair_of_lines(spark):
    rng = random.Random(7)
    line = lambda most: prose(rng, rng.randint(1, most)) + "\n" * rng.choice([0, 0, 0, 1, 2])
    block = lambda: [line(most) for most in [rng.choice([2, 7, 7, 12, 30])] for _ in range(rng.randint(1, 20))]
    docs, expected = [], {}
    for n in range(150):
        shared = [block() for _ in range(3)]
        first, second = ("\n".join(x for part in rng.sample(shared, 3) for x in [*part, *block()]) for _ in range(2))
        docs += [(n, first), (1000 + n, second)]
        expected |= {n: first, 1000 + n: plain_cut(first, second)}
    assert sum(expected[i] != text for i, text in docs) > 50
    assert texts(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))) == expected


def test_very_common_passages(spark, passages):
    rng, one_line, several, _ = passages
    shared = [one_line, several]
    docs = [(n, f"{prose(rng, 9)}\n{shared[n % 2]}") for n in range(3000)]
    left = texts(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")))
    assert left == {n: text if n < 2 else text.split("\n")[0] for n, text in docs}
