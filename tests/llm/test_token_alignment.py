import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendlake.llm.token_alignment import Aligner, align_documents, aligned_corpus, byte_letters, common_ends, linked_documents, score_links


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(files):
    return Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())


@pytest.fixture(scope="module")
def plainly_grouped(files):
    """Groups by the tokenizers' own libraries and sets of ends: a function of a text."""
    first, second, letters = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_letters()
    first.encode_special_tokens = True

    def spell(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(map(letters.get, t))) for i, t in zip(a.ids, a.tokens)]
        b = [(i, spell(second.id_to_piece(i))) for i in second.encode(text)]
        if {b"".join(s for _, s in t) for t in (a, b)} != {(" " + text).encode()}:
            return []
        ends = [[sum(len(s) for _, s in t[: n + 1]) for n in range(len(t))] for t in (a, b)]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        return [tuple([i for (i, _), e in zip(t, es) if lo < e <= hi] for t, es in zip((a, b), ends)) for lo, hi in zip(cuts, cuts[1:])]

    return groups


def grouped(*aligned):
    a, b, a_stops, b_stops = (x.tolist() for x in aligned)
    return [(a[i:k], b[j:m]) for i, k, j, m in zip([0, *a_stops], a_stops, [0, *b_stops], b_stops)]


def test_common_ends_are_those_of_sets():
    rng = random.Random(2)
    for _ in range(3000):
        last = rng.randint(1, 60)
        a, b = (sorted({last, *rng.sample(range(1, last + 1), rng.randint(0, last))}) for _ in "ab")
        shared = sorted(set(a) & set(b))
        assert tuple(x.tolist() for x in common_ends(a, b)) == ([a.index(n) + 1 for n in shared], [b.index(n) + 1 for n in shared])


def test_groups_of_odd_texts(aligner, plainly_grouped):
    rng = random.Random(3)
    letters = ["a", "the", " ", "  ", "\n", "\t", "é", "é", "東", "ß", "▁", "<|endoftext|>", "<s>", "<0x0A>", "'ll", "\x00", "​", "12", "\U0001f600", "."]
    for _ in range(2000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        assert grouped(*aligner.align(text)) == plainly_grouped(text), repr(text)


def check(rows, docs, plainly_grouped, files):
    """Every row against counts over all groups."""
    groups = {text: plainly_grouped(text) for _, text in rows}
    links = {text: [(a[-1], b[-1]) for a, b in found] for text, found in groups.items()}
    counts = Counter(link for _, text in rows for link in links[text])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    spelled = lambda found: ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in found)
    expected = [
        (
            i,
            *(sum(len(g[n]) for g in groups[text]) for n in (0, 1)),
            len(groups[text]),
            hashlib.sha256(spelled(groups[text]).encode()).hexdigest() if groups[text] else "",
            len(links[text]),
            sum(counts[link] == highest[link[1]] for link in links[text]),
            sum(counts[link] for link in links[text]),
        )
        for i, text in rows
    ]
    found = score_links(linked_documents(docs, *files)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_counts_over_a_small_corpus(spark, plainly_grouped, files):
    rng = random.Random(4)
    words = ["thing", "Something", "un-do", "naïve", "東京都", "x=1;", "misaligned", "▁"]
    rows = [(n, " ".join(rng.choices(words[: 7 + (n % 9 == 0)], k=n % 12))) for n in range(120)]
    check(rows, spark.createDataFrame(rows, "doc_id long, text string"), plainly_grouped, files)


def test_odd_rows(odd_documents, no_documents, plainly_grouped, files):
    short = odd_documents.where("text IS NULL OR length(text) < 1000")
    check([(r.doc_id, r.text) for r in short.collect()], short, plainly_grouped, files)
    assert align_documents(odd_documents, *files).count() == odd_documents.count()
    assert score_links(linked_documents(no_documents, *files)).count() == 0


def test_corpus(spark, small_tables):
    found = aligned_corpus(spark, small_tables).collect()
    assert len(found) == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert all(r.n_best <= r.n_links == r.n_groups <= min(r.n_a, r.n_b) and r.n_links <= r.count_sum for r in found)
