"""Finds benchmark text in training documents by exact word n-grams.

Texts are compared as sequences of words: ASCII letters in lower case, digits
and everything beyond ASCII. Each run of `window` words of a benchmark item is
a window; a shorter item is one window as a whole. The windows are broadcast as
a hash set, every document is scanned once, and a hash hit counts only after
its words have been compared.

The broadcast has a fixed bound. Benchmarks with more text than `block_bytes`
are dealt into blocks below it, and the documents are scanned once per block,
their hits so far written out in between.

Null, empty and symbol-only texts have no words, never match, and are clean.
Repeated rows are judged alike. An empty benchmark leaves every document clean;
windows of an item without an id count as hits but name no item.
Other columns pass through untouched, whatever their names.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read_benchmark, read_documents, saved

WINDOW = 13
# A document is contaminated when hit words are at least one in so many.
HIT_WORDS_IN = 20
# Benchmark text per broadcast block. Its windows take four times as much in each worker process, and eight while they are laid out.
BLOCK_BYTES = 32 << 20
TEXTS_AT_ONCE = 512

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def rolling_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n word numbers."""
    out = np.zeros(max(len(ids) - n + 1, 0), np.uint64)
    for i in range(n if len(out) else 0):
        out = out * _FACTOR + ids[i : i + len(out)]
    return out


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for every word, the same within one process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class Windows(NamedTuple):
    """All windows of one size, by ascending hash."""

    hashes: np.ndarray
    firsts: np.ndarray  # their first words, counted through all items
    owners: np.ndarray  # the items they stand in


class WindowSet:
    """The windows of some benchmark items, found by hash and compared word by word.

    Only the items travel. Each worker process lays out their windows on first
    use and keeps them: the words as one text, and a few numbers for each word.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def words(self) -> tuple[bytes, np.ndarray]:
        """The items' words, each with a space behind it, and where each starts."""
        text = b"".join(b" ".join([*words_of(t), b""]) for _, t in self.items)
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        return text, np.concatenate([[0], spaces + 1]).astype(np.int32 if len(text) < 1 << 31 else np.int64)

    def phrase(self, first: int, n: int) -> bytes:
        text, starts = self.words
        return text[starts[first] : starts[first + n]]

    @cached_property
    def windows(self) -> dict[int, Windows]:
        numbers = [word_numbers(words_of(t)) for _, t in self.items]
        counts = np.array(list(map(len, numbers)), np.int64)
        starts, sizes = np.cumsum(counts) - counts, np.minimum(counts, self.window)
        numbers, out = np.concatenate([np.zeros(0, np.uint64), *numbers]), {}
        for n in set(sizes.tolist()) - {0}:
            items = np.flatnonzero(sizes == n)
            each = counts[items] - n + 1
            owners = np.repeat(items, each).astype(np.int32)
            firsts = (np.arange(each.sum()) + np.repeat(starts[items] - np.cumsum(each) + each, each)).astype(np.int32)
            hashes = rolling_hashes(numbers, n)[firsts]
            order = np.argsort(hashes, kind="stable")
            hashes, firsts, owners = hashes[order], firsts[order], owners[order]
            kept = np.ones(len(order), bool)
            for i in np.flatnonzero((hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])).tolist():
                kept[i] = self.phrase(firsts[i], n) != self.phrase(firsts[i + 1], n)
            out[n] = Windows(hashes[kept], firsts[kept], owners[kept])
        return out

    def find(self, texts: list[bytes]) -> tuple[list[int], dict[int, tuple[list[tuple[int, int]], set[str]]]]:
        """Each text's word count, and for texts with windows their places and items."""
        words, starts = [], [0]
        for t in texts:
            words += words_of(t)
            words.append(b"\n")  # no window runs from one text into the next
            starts.append(len(words))
        numbers, starts = word_numbers(words), np.array(starts)
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        for n, (hashes, firsts, owners) in self.windows.items():
            hashed = rolling_hashes(numbers, n)
            at = np.searchsorted(hashes, hashed)
            for i in np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == hashed).tolist():
                phrase = b" ".join([*words[i : i + n], b""])
                equal = range(at[i], np.searchsorted(hashes, hashed[i], "right"))
                items = {self.items[owners[k]][0] for k in equal if self.phrase(firsts[k], n) == phrase}
                if items:
                    text = int(np.searchsorted(starts, i, "right")) - 1
                    places, seen = found.setdefault(text, ([], set()))
                    places.append((i - int(starts[text]), i - int(starts[text]) + n))
                    seen |= items
        return (np.diff(starts) - 1).tolist(), found


def merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(places):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in lists of about `block_bytes` of text at most."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield [(r.id, bytes(r.text)) for r in part.toLocalIterator()]


def _scan(rows: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    """`rows` (row, text, n_words, hits, item_ids) with what one block of items adds."""
    model, schema = rows.sparkSession.sparkContext.broadcast(WindowSet(items, window)), rows.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            counts, found = model.value.find(b.column("text").to_pylist())
            hits, ids = b.column("hits").to_pylist(), b.column("item_ids").to_pylist()
            for i, (places, names) in found.items():
                hits[i] = [{"start": x, "stop": y} for x, y in merged([*((h["start"], h["stop"]) for h in hits[i]), *places])]
                ids[i] = sorted({*ids[i], *names} - {None})
            columns = [b.column("row"), b.column("text"), pa.array(counts, pa.int64()), pa.array(hits, b.column("hits").type), pa.array(ids, b.column("item_ids").type)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(scan, schema)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    carry: str = "*",
) -> DataFrame:
    """(row, n_words, hits, item_ids): a document's columns `carry`, its number of
    words, the ranges of words that lie in benchmark windows, and the items they
    come from, sorted as strings."""
    rows = docs.select(
        F.struct(carry).alias("row"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<struct<start: bigint, stop: bigint>>)").alias("hits"),
        F.expr("CAST(array() AS array<string>)").alias("item_ids"),
    )
    for n, items in enumerate(_benchmark_blocks(benchmark, block_bytes, item_id_col, item_text_col)):
        rows = _scan(saved(rows, "benchmark-hits") if n else rows, items, window)
    return rows.drop("text")


def hit_words() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h.stop - h.start)


def is_contaminated() -> Column:
    """Whether at least one word in HIT_WORDS_IN comes from benchmark windows."""
    return (hit_words() > 0) & (hit_words() * HIT_WORDS_IN >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that are not contaminated, unchanged."""
    return benchmark_hits(docs, benchmark).where(~is_contaminated()).select("row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: words, words from the benchmark, the items they come from as a digest, and the verdict."""
    return benchmark_hits(docs, benchmark, carry=id_col).select(
        f"row.{id_col}",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def contaminated_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the `benchmark` items, and whether it must go."""
    return contamination_report(read_documents(spark, folder), read_benchmark(spark, folder))
