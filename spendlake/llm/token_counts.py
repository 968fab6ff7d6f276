"""Counts the tokens of every document under a unigram segmentation.

A text's pre-tokens are its words, each led by the vocabulary's word mark. A
pre-token is cut into the vocabulary pieces with the highest total score, found
by dynamic programming over its prefixes. Pre-tokens that begin alike share
those prefixes, so the distinct ones of a batch are walked as a trie in
depth-first order: each prefix is scored once, and only the path to the current
node is held. A terminal node's count is kept for later batches.

The vocabulary gives pieces in order of rank. A piece's score is the log of its
probability under Zipf's law for that rank. Characters outside the vocabulary
count one token per UTF-8 byte.

Null and blank texts have no tokens. Repeated rows get equal counts. An empty
table gives an empty result. Other columns are ignored.
"""

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.llm.common import read_documents

WORD_MARK = "▁"
# Score of one byte of a character that no piece covers: below any piece.
BYTE_SCORE = -30.0
# Pre-tokens whose counts one worker keeps; beyond it the memory starts afresh.
MEMORY_WORDS = 1_000_000


def zipf_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Scores of pieces given in order of rank."""
    pieces = list(pieces)
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))) or 1)
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


def read_pieces(model: bytes) -> list[str]:
    """The ordinary pieces of a sentencepiece model, in order."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
    return [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not special(i)]


def shared_prefix(a: str, b: str) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while a[low] == b[low]:
        low += 1
    return low


class TokenCounter:
    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=0)
        self.counts: dict[str, int] = {}

    def count(self, words: set[str]) -> dict[str, int]:
        """Tokens of each distinct pre-token."""
        scores, longest, counts = self.scores, self.longest, {}
        path, best, tokens = "", [0.0], [0]  # for every prefix of `path`: its best score and count
        for word in sorted(words):
            kept = shared_prefix(path, word)
            del best[kept + 1 :], tokens[kept + 1 :]
            for end in range(kept + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, fewest = best[end - 1] + BYTE_SCORE * size, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, fewest = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(fewest)
            path, counts[word] = word, tokens[-1]
        return counts

    def of_texts(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        known, words = self.counts, [t.split() for t in texts]
        new = {w for ws in words for w in ws if w not in known}
        if len(known) + len(new) > MEMORY_WORDS:
            new = {w for ws in words for w in ws}
            known.clear()
        known.update((w[1:], n) for w, n in self.count({WORD_MARK + w for w in new}).items())
        return list(map(len, words)), [sum([known[w] for w in ws]) for ws in words]


_counters: dict[int, TokenCounter] = {}


def _counter(pieces: list[str]) -> TokenCounter:
    """This worker's counter, kept between tasks."""
    key = hash(tuple(pieces))
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(zipf_scores(pieces))
    return _counters[key]


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and tokens of every document under the model's vocabulary."""
    with open(model_file, "rb") as f:
        pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(f.read()))  # a vocabulary of a few MB at most
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces.value)
        for b in batches:
            words, tokens = counter.of_texts(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], schema.names)

    return rows.mapInArrow(count, schema)


def token_count_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The words and tokens of every document."""
    return token_counts(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
