"""Concatenate-and-cut packing of documents into fixed token windows.

All documents form one stream of token ids, each followed by an end id, and the
stream is cut every `length` ids. Only the last sequence can be short, so
padding stays below one sequence for the whole corpus. Two passes give every
document its place in the stream: tokenising counts the ids before it within
its task, and prefix sums over the tasks' totals (one number each) add the ids
of all earlier tasks. No text or token crosses the network.

Null and empty texts hold just the end id. Repeated rows and repeated or null
ids are packed like any other. An empty table gives no pieces. Columns other
than the id and the text are ignored.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spendlake.llm.common import read_documents, saved

SEQUENCE_LENGTH = 2048
END_ID = 1
# Parts of texts whose ids one worker keeps; beyond it the memory starts afresh.
MEMORY_PARTS = 1_000_000
# Bytes of ids in one batch handed back to Spark.
BATCH_BYTES = 16 << 20

# Texts in which each run of letters can be encoded apart from what surrounds it:
# white space, printable ASCII without ' and <, and Latin-1 letters.
PLAIN_TEXT = re.compile(r"[\t\n\r -&(-;=-~À-ÿ]*")
PARTS = re.compile(r"[^\W\d_]+|(?:[^\w\s]|[\d_])+")
# Control characters that end a word in Python but not in a tokenizer.
INNER_CONTROLS = re.compile(r"[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts part by part, remembering each part's ids.

    Parts are runs of letters and of other characters, or whole words where
    those depend on each other. The ids are those of encoding the whole text,
    for tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task owns one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if INNER_CONTROLS.search(text):
            return self._encode_whole(text)
        parts, known = PARTS.findall(text) if PLAIN_TEXT.fullmatch(text) else text.split(), self.known
        try:
            return b"".join(map(known.__getitem__, parts))
        except KeyError:
            if len(known) > MEMORY_PARTS:
                known.clear()
            new = set(parts).difference(known)
            letters = [p for p in new if p.isalpha() and PLAIN_TEXT.fullmatch(p)]
            known.update(self._encode_letters(letters))
            known.update((p, self._encode_whole(p)) for p in new.difference(letters))
            return b"".join(map(known.__getitem__, parts))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of runs of letters, many to a call; a call numbers the run of each id."""
        out = {}
        for at in range(0, len(parts), 1000):
            some = parts[at : at + 1000]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids, runs = np.array(encoding.ids, "<u4").tobytes(), np.array(encoding.word_ids)
            cuts = (4 * np.searchsorted(runs, np.arange(len(some) + 1))).tolist()
            out.update((p, ids[a:b]) for p, a, b in zip(some, cuts, cuts[1:]))
        return out


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids, with its task and the ids before it in that task, as a written table."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of a few MB
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([
        rows.schema["id"],
        T.StructField("tokens", T.BinaryType()),
        T.StructField("task", T.IntegerType()),
        T.StructField("before", T.LongType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, before = _encoder(model.value), TaskContext.get().partitionId(), 0

        def batch(ids, tokens, starts):
            columns = [ids, pa.array(tokens, pa.binary()), pa.array([task] * len(tokens), pa.int32()), pa.array(starts, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for b in batches:
            ids, first, size, tokens, starts = b.column(0), 0, 0, [], []
            for n, text in enumerate(b.column(1)):
                tokens.append(encoder.encode(text.as_py()) + end)
                starts.append(before)
                before += len(tokens[-1]) // 4
                size += len(tokens[-1])
                if size >= BATCH_BYTES:
                    yield batch(ids.slice(first, len(tokens)), tokens, starts)
                    first, size, tokens, starts = n + 1, 0, [], []
            if tokens:
                yield batch(ids.slice(first, len(tokens)), tokens, starts)

    return saved(rows.mapInArrow(encode, schema), "tokens")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence.

    `tokens` holds the piece's ids as little-endian unsigned 32-bit numbers;
    `start` counts its document's ids before it, `offset` those before it in
    its sequence; `doc_tokens` is the document's length.
    """
    table = tokenised(docs, tokenizer_file, end_id, id_col, text_col)
    n = F.expr("CAST(octet_length(tokens) DIV 4 AS BIGINT)")
    totals = table.groupBy("task").agg(F.sum(n).alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = table.join(F.broadcast(bases), "task").select(  # one row per task that tokenised
        "id", "tokens", n.alias("n"), (F.col("base") + F.col("before")).alias("at")
    )

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("at"), F.col("n"))
        return F.struct(
            start.alias("start"),
            (stop - start).alias("length"),
            F.substring("tokens", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        )

    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("n") - 1) / length)
    pieces = placed.select("id", F.col("n").alias("doc_tokens"), F.explode(F.transform(F.sequence(first, last), piece)).alias("p"))
    return pieces.select(F.col("id").alias(id_col), "p.start", "p.length", "p.tokens", "doc_tokens", "p.sequence_id", "p.offset")


def piece_digests(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        id_col, "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of `documents` lies in 2048-token training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_digests(pack_documents(read_documents(spark, folder), tokenizer))
