import os
import random
from functools import cache

import pytest

from spendlake.llm.common import read_documents
from spendlake.llm.token_counts import BYTE_SCORE, WORD_MARK, TokenCounter, read_pieces, token_counts, zipf_scores


def plain_count(word, scores):
    """Tokens of the best segmentation, trying all of them."""

    @cache
    def best(rest):
        if not rest:
            return 0.0, 0
        size = len(rest[0].encode())
        score, count = best(rest[1:])
        options = [(score + size * BYTE_SCORE, count + size)]
        for end in range(1, len(rest) + 1):
            if rest[:end] in scores:
                score, count = best(rest[end:])
                options.append((score + scores[rest[:end]], count + 1))
        return max(options)

    return best(word)[1]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_against_all_segmentations(spark, small_tables, model_file):
    scores = zipf_scores(read_pieces(open(model_file, "rb").read()))
    docs = {r.doc_id: r.text for r in read_documents(spark, small_tables).collect()}
    words = {w for t in docs.values() for w in t.split()}
    some = sorted(w for w in words if len(w) < 40)[::7]
    counts = TokenCounter(scores).count({WORD_MARK + w for w in words})
    assert [counts[WORD_MARK + w] for w in some] == [plain_count(WORD_MARK + w, scores) for w in some]
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(read_documents(spark, small_tables), model_file).collect()}
    assert found == {i: (len(t.split()), sum(counts[WORD_MARK + w] for w in t.split())) for i, t in docs.items()}


def test_shared_prefixes_do_not_change_scores():
    rng = random.Random(1)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 5))): -rng.random() * 9 for _ in range(60)}
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(500)}
    together = TokenCounter(scores).count(words)
    assert together == {w: TokenCounter(scores).count({w})[w] for w in words}


def test_odd_rows(odd_documents, no_documents, model_file):
    rows = token_counts(odd_documents, model_file).collect()
    assert len(rows) == odd_documents.count()
    assert {(r.n_words, r.n_tokens) for r in rows if r.doc_id in (1, 2, 3)} == {(0, 0)}
    assert token_counts(no_documents, model_file).count() == 0
