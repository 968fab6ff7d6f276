import re
from collections import Counter

import pytest

from spendlake.llm.common import read_documents
from spendlake.llm.quality_rules import RULES, ablation, fails, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    held = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if held[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_measurements_against_brute_force(spark, data_root, tables):
    docs = read_documents(spark, f"{data_root}/{tables}")
    found = sorted(map(tuple, rule_ledger(docs).select("doc_id", *MEASURES).collect()), key=str)
    assert found == sorted(((r.doc_id, *plain(r.text)) for r in docs.collect()), key=str)


def test_small_texts(spark):
    texts = ["a b c a b c", "a a a a", "a b", "a b c", "x a b c y a b c\nx\nx\n \n \n", "", None, "\x0b\x1c \x85", "é|é #"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in rule_ledger(docs).select("doc_id", *MEASURES).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}
    assert found[0][-1] == 6 and found[1][-1] == 4


def test_policies_and_ablation(spark, small_tables):
    ledger = rule_ledger(read_documents(spark, small_tables)).cache()
    rows = ledger.collect()
    alone = {r.rule: (r.documents, r.only_this) for r in ablation(ledger).collect()}
    assert alone == {
        rule: (sum(r.failures >> bit & 1 for r in rows), sum(r.failures == 1 << bit for r in rows)) for bit, rule in enumerate(RULES)
    }
    assert ledger.where(fails("base")).count() == sum(r.failures & 3 != 0 for r in rows)


def test_odd_rows(odd_documents, no_documents):
    found = rule_ledger(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.failures & 1 for r in found if r.n_words == 0)
    assert rule_ledger(no_documents).count() == 0
