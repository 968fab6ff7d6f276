"""Aligns the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes. Wherever a token of each ends at the
same byte, the text can be cut, and what lies between two cuts is a group of
tokens that stand for each other. Mostly one token stands for one, so the groups
are found along a diagonal: the ends of both sequences are compared at the
current distance of their indices, in stretches that double in length while they
agree. Where they part, the two tokens are followed to their next common end, and
the search goes on at the new distance.

The last tokens of a group end together and form a link. Over a corpus, counts of
linked ids tell which token of one vocabulary best stands for one of the other.

The first tokenizer is a byte-level BPE whose ids follow the order of its merges;
it is given a space before the text, since the second, a sentencepiece model,
adds one. Special tokens in a text are plain text. Null and empty texts have no
tokens, nor have texts that one of the tokenizers doesn't reproduce byte for
byte. Repeated rows count like any other; an empty table gives an empty result.
Other columns play no part.

Two linked tokens end in the same bytes, so one is a suffix of the other: there
are no more kinds of links than bytes in both vocabularies, however large the
corpus. Their counts are therefore small enough to broadcast.
"""

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import ne
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spendlake.llm.common import read_documents, saved

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word with the spaces before it.
WORDS = re.compile(" +[^ ]*")
# Words whose ids one worker keeps; beyond it the memory starts afresh.
MEMORY_WORDS = 600_000


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable
    Latin-1 characters stand for themselves, the others are numbered from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE from a tokenizers JSON file."""

    def __init__(self, definition: str):
        import tiktoken

        letters, model = byte_letters(), json.loads(definition)["model"]
        spelled = {t: i for t, i in model["vocab"].items() if letters.keys() >= set(t)}
        merged = [spelled["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary do not follow the order of its merges")
        # A special token has no merge, so no text can reach it.
        reached = set(merged)
        ranks = {bytes(letters[c] for c in t): i for t, i in spelled.items() if len(t) == 1 or i in reached}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelling = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelling[i] = token

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, which they always spell."""
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


class PieceTokenizer:
    """A sentencepiece model that remembers the ids of words.

    A word takes the spaces before it along. No piece goes on after a word's end,
    so each word has the same ids in any text.
    """

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        piece = self.model.id_to_piece
        self.spelling = [
            bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]
        if any(b" " in s.lstrip(b" ") for s in self.spelling):
            raise ValueError("the vocabulary has pieces of several words")
        self.space = self.model.piece_to_id("▁")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of a text after a space, or None if they don't spell it."""
        words, known = WORDS.findall(" " + text), self.known
        new = set(words).difference(known)
        if new:
            if len(known) > MEMORY_WORDS:
                known.clear()
                new = set(words)
            self._learn(list(new))
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        except TypeError:  # a word without ids
            return None

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, or None for those that their ids don't spell."""
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):  # the model adds the first space
            ids = ids or [self.space]
            spelled = b"".join(map(self.spelling.__getitem__, ids)) == word.encode()
            self.known[word] = pack(f"{len(ids)}i", *ids) if spelled else None


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For two rising lists with the same last number: the index after each number they share, in both."""
    starts_a, starts_b, lengths = [], [], []  # runs of numbers that agree one to one
    i = j = 0
    while i < len(a):
        starts_a.append(i)
        starts_b.append(j)
        stretch = 8
        while (some := a[i : i + stretch]) == (others := b[j : j + stretch]) and some:
            i, j, stretch = i + len(some), j + len(some), 2 * stretch
        if some:
            same = list(map(ne, some, others)).index(True)
            i, j = i + same, j + same
        lengths.append(i - starts_a[-1])
        if some:
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
    first, other, length = np.array([starts_a, starts_b, lengths], np.int32)
    stops = np.arange(1, length.sum() + 1, dtype=np.int32) + np.repeat(first - np.cumsum(length, dtype=np.int32) + length, length)
    return stops, stops + np.repeat(other - first, length)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a, self.b = ByteTokenizer(byte_json), PieceTokenizer(piece_model)
        self.lengths = [np.array([len(s) for s in t.spelling]) for t in (self.a, self.b)]

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both arrays of ids, and where in each the groups end."""
        b = self.b.encode(text) if text else None
        if b is None:
            return (np.zeros(0, np.int32),) * 4
        a = self.a.encode(" " + text)
        return a, b, *common_ends(*(np.cumsum(lengths[ids]).tolist() for lengths, ids in zip(self.lengths, (a, b))))


@lru_cache(maxsize=1)
def _aligner(byte_json: str, piece_model: bytes) -> Aligner:
    """This worker's aligner, kept between tasks."""
    return Aligner(byte_json, piece_model)


def _each_text(docs: DataFrame, byte_json: str, piece_model: str, id_col: str, text_col: str, result, **columns) -> DataFrame:
    """Per document its id and what `result` makes of its aligned tokens, in the given columns."""
    with open(byte_json, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))  # vocabularies of a few MB
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = docs.select(id_col, *[value.alias(name) for name, value in columns.items()]).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            # A few texts at a time, as a batch may hold very long ones.
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                found = zip(*(result(*aligner.align(text.as_py())) for text in some.column(1)))
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array(c, t) for c, t in zip(found, types))], schema.names)

    types = [to_arrow_type(f.dataType) for f in schema.fields[1:]]
    return rows.mapInArrow(align, schema)


def align_documents(docs: DataFrame, byte_json: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the ids of both tokenizers (`a`, `b`) and, for each group of
    tokens that stand for each other, the number of ids up to its end (`a_stops`, `b_stops`)."""
    ids = F.array(F.lit(0))
    return _each_text(docs, byte_json, piece_model, id_col, text_col, lambda *aligned: aligned, a=ids, b=ids, a_stops=ids, b_stops=ids)


class _Pairs(dict):
    """The text of groups of one token each, by link."""

    def __missing__(self, link: int) -> str:
        self[link] = text = f"{link >> 32}|{link & 0xFFFFFFFF}"
        return text


_pairs = _Pairs()  # there are few kinds of links


@lru_cache(maxsize=50_000)
def _group(a: tuple[int, ...], b: tuple[int, ...]) -> str:
    """The text of a group of several tokens."""
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def links_of(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> tuple[int, int, int, str, bytes]:
    """The numbers of tokens and groups, a digest of the groups (as text: `5,7|3;12|4,4`), and the links."""
    if not len(a_stops):
        return 0, 0, 0, "", b""
    links = a[a_stops - 1].astype("<i8") << 32 | b[b_stops - 1]
    groups = list(map(_pairs.__getitem__, links.tolist()))
    a_starts, b_starts = (np.concatenate([[0], stops[:-1]]) for stops in (a_stops, b_stops))
    several = np.flatnonzero((a_stops - a_starts > 1) | (b_stops - b_starts > 1))
    cuts = (x[several].tolist() for x in (a_starts, a_stops, b_starts, b_stops))
    a_ids, b_ids = a.tolist(), b.tolist()
    for n, a_start, a_stop, b_start, b_stop in zip(several.tolist(), *cuts):
        groups[n] = _group(tuple(a_ids[a_start:a_stop]), tuple(b_ids[b_start:b_stop]))
    return len(a), len(b), len(a_stops), hashlib.sha256(";".join(groups).encode()).hexdigest(), links.tobytes()


def linked_documents(docs: DataFrame, byte_json: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its tokens, groups and their digest, and its links as little-endian
    64-bit numbers with the first tokenizer's id in the upper half."""
    n = F.lit(0).cast("long")
    return _each_text(
        docs, byte_json, piece_model, id_col, text_col, links_of, n_a=n, n_b=n, n_groups=n, groups_sha256=F.lit(""), links=F.lit(b"")
    )


def link_counts(linked: DataFrame) -> DataFrame:
    """(link, count): how often each two ids are linked in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts)], ["link", "count"])

    return linked.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def score_links(linked: DataFrame) -> DataFrame:
    """`linked` with, in place of the links, their number, how many of them are the
    most frequent link of their second id, and the sum of their counts."""
    counts = link_counts(linked).orderBy("link").toArrow()  # bounded by the vocabularies
    kinds, counts = (counts.column(c).to_numpy() for c in ("link", "count"))
    highest = np.zeros(int((kinds & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, kinds & 0xFFFFFFFF, counts)
    known = linked.sparkSession.sparkContext.broadcast((kinds, counts, counts == highest[kinds & 0xFFFFFFFF]))
    kept = [c for c in linked.columns if c != "links"]
    schema = linked.select(*kept, *[F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts, best = known.value
        for batch in batches:
            places = [np.searchsorted(kinds, np.frombuffer(x.as_buffer(), "<i8")) for x in batch.column("links")]
            sums = zip(*((len(p), int(best[p].sum()), int(counts[p].sum())) for p in places))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(s, pa.int64()) for s in sums)], schema.names)

    return linked.mapInArrow(score, schema)


def aligned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every one of the `documents`."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    linked = saved(linked_documents(read_documents(spark, folder), *files), "token-links")
    return score_links(linked).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
