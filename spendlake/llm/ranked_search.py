"""Ranks all documents for each of many queries, by the words they share.

Terms are runs of ASCII letters, digits and everything beyond ASCII, with A to Z
in lower case. A document scores for each distinct term of the query: rare terms
weigh more, repeats of a term add less and less, and long documents need more of
them. All of this is integer arithmetic, so scores don't depend on the order of
addition; equal scores rank by ascending document id.

Documents are scored in blocks. For each query term a block has a posting list,
the documents that hold it and what the term adds to their scores (its impact),
with a table of range maxima. A search starts from the block as one interval of
documents. The sum of each list's maximum within an interval bounds every score
there. The interval with the highest bound is split at the document that has the
highest impact in it; that document is scored, and both sides get bounds of their
own. The search ends when no bound reaches the lowest score that still ranks.
Intervals are split several at a time, the best first.

Queries are broadcast in blocks of at most `block_bytes` of text; the documents
are read once for each. Null, empty and symbol-only texts have no terms: such
documents never rank, and such queries find nothing. Repeated documents rank one
after the other, repeated queries each get their own results, and documents
without an id rank behind others of the same score. Other columns play no part.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlake.llm.common import read_benchmark, read_documents, saved
from spendlake.llm.decontaminate import words_of

BEST = 10
BLOCK_BYTES = 16 << 20
# Postings (a document and a query term in it) held at a time.
BLOCK_POSTINGS = 1 << 20
# Intervals split at a time, at most.
WIDEST = 1 << 10


class Postings:
    """The posting lists of one block of documents, one after the other, with range maxima."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        order = np.argsort(terms * n_docs + docs)
        self.keys, self.impacts, self.n_docs = (terms * n_docs + docs)[order], impacts[order], n_docs
        # highest[k][i]: where the highest of the 2^k impacts from i on stands.
        self.highest = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.bincount(terms).max(initial=0))
        while 2 << len(self.highest) - 1 <= longest:
            below, half = self.highest[-1], 1 << len(self.highest) - 1
            a, b = below[:-half], below[half:]
            self.highest.append(np.where(self.impacts[a] >= self.impacts[b], a, b))
        self.starts = np.cumsum([0] + [len(level) for level in self.highest])
        self.highest = np.concatenate(self.highest)

    def maxima(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range of postings the highest impact and the document that has it; 0 and any for empty ones."""
        filled = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        a = self.highest[np.where(filled, self.starts[level] + low, 0)]
        b = self.highest[np.where(filled, self.starts[level] + high - (1 << level), 0)]
        at = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return np.where(filled, self.impacts[at], 0), self.keys[at] % self.n_docs

    def search(self, terms: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that rank among the `best` for the given terms and score at least `least`, and their scores."""
        docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), max(least, 1)
        ends = np.searchsorted(self.keys, np.stack([terms, terms + 1]) * self.n_docs)
        terms, ends = terms[ends[0] < ends[1]], ends[:, ends[0] < ends[1]]
        if not len(terms):
            return docs, scores
        low, high, width = ends[:1], ends[1:], 1
        bounds, middles = self._bounded(low, high)
        while len(bounds):
            first = np.argsort(-bounds, kind="stable")
            first, rest = first[:width], first[width:]
            # Score the documents at which the best intervals are split.
            wanted = terms * self.n_docs + middles[first, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            docs = np.concatenate([docs, middles[first]])
            scores = np.concatenate([scores, np.where(held, self.impacts[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1)])
            ranked = np.lexsort((docs, -scores))[:best]
            docs, scores = docs[ranked], scores[ranked]
            if len(docs) == best:
                least = max(least, int(scores[-1]))
            # Both sides of each go on, with all other intervals, where they can still rank.
            sides = np.concatenate([low[first], at + held]), np.concatenate([at, high[first]])
            side_bounds, side_middles = self._bounded(*sides)
            low, high = np.concatenate([low[rest], sides[0]]), np.concatenate([high[rest], sides[1]])
            bounds, middles = np.concatenate([bounds[rest], side_bounds]), np.concatenate([middles[rest], side_middles])
            open_ = bounds >= least
            low, high, bounds, middles = low[open_], high[open_], bounds[open_], middles[open_]
            width = min(2 * width, WIDEST)
        return docs[scores >= least], scores[scores >= least]

    def _bounded(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the bound on its scores and the document with its highest impact."""
        impacts, docs = self.maxima(low, high)
        return impacts.sum(axis=1), docs[np.arange(len(docs)), impacts.argmax(axis=1)]


def document_terms(docs: DataFrame, number: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with terms: their number, and the numbers and counts of those that `number` has, as 32-bit integers."""
    known = docs.sparkSession.sparkContext.broadcast(number)
    rows = docs.where(F.col(text_col) != "").select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("n"), F.lit(b"").alias("terms"), F.lit(b"").alias("counts")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = Counter(words_of(text.as_py()))
                sizes.append(found.total())
                held = {number[w]: found[w] for w in found.keys() & number.keys()}
                terms.append(np.fromiter(held, "<i4").tobytes())
                counts.append(np.fromiter(held.values(), "<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms), pa.array(counts)], schema.names)

    return rows.mapInArrow(count, schema).where("n > 0")


def documents_with(table: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the numbered terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "held"])

    found = table.select("terms").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found.column("term").to_numpy()] = found.column("held").to_numpy()
    return out


def _blocks(batches: Iterator[pa.RecordBatch], block_postings: int) -> Iterator[pa.Table]:
    """Rows by ascending id, in tables of about `block_postings` postings."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch.column("terms").nbytes // 4 + batch.num_rows
        if size >= block_postings:
            yield pa.Table.from_batches(some).sort_by("id")
            some, size = [], 0
    if some:
        yield pa.Table.from_batches(some).sort_by("id")


def _search_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], best: int, block_postings: int, id_col: str, text_col: str) -> DataFrame:
    """(query, id, score): a few rows per query and task, with all that rank among them."""
    number: dict[bytes, int] = {}
    asked = [(query, np.array([number.setdefault(w, len(number)) for w in dict.fromkeys(terms)], np.int64)) for query, terms in queries]
    table = saved(document_terms(docs, number, id_col, text_col), "search-terms")
    n_docs, n_terms = table.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held) + 1))) for held in documents_with(table, len(number))], np.int64)
    model = docs.sparkSession.sparkContext.broadcast((asked, weights))
    schema = table.select(F.lit(0).cast("long").alias("query"), "id", F.lit(0).cast("long").alias("score")).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = model.value
        reached = {query: np.zeros(0, np.int64) for query, _ in asked}
        for block in _blocks(batches, block_postings):
            terms, counts = (np.frombuffer(b"".join(block.column(c).to_pylist()), "<i4").astype(np.int64) for c in ("terms", "counts"))
            held = np.array([len(t) // 4 for t in block.column("terms").to_pylist()])
            length = np.array([10 + 90 * n * n_docs // n_terms for n in block.column("n").to_pylist()], np.int64)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, held)))
            postings = Postings(terms, np.repeat(np.arange(len(held)), held), impacts, len(held))
            for query, wanted in asked:
                so_far = reached[query]
                docs, scores = postings.search(wanted, best, int(so_far[-1]) if len(so_far) == best else 1)
                reached[query] = -np.sort(-np.concatenate([so_far, scores]))[:best]
                if len(docs):
                    ids = block.column("id").take(pa.array(docs)).combine_chunks()
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), query)), ids, pa.array(scores)], schema.names)

    return table.mapInArrow(search, schema)


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    block_bytes: int = BLOCK_BYTES,
    block_postings: int = BLOCK_POSTINGS,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Per query its `best` highest-scoring documents: the query's id, `rank` from 1, the document's id and `score`."""
    asked = saved(
        queries.where(F.col(query_text_col) != "").select(
            F.monotonically_increasing_id().alias("query"), F.col(query_id_col).alias("name"), F.col(query_text_col).cast("binary").alias("text")
        ),
        "search-queries",
    )
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text")
        some = _search_block(docs, [(r.query, words_of(bytes(r.text))) for r in part.toLocalIterator()], best, block_postings, id_col, text_col)
        found = some if found is None else found.unionByName(some)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("query", "name"), "query").select(
        F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
    )


def searched_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each `benchmark` item."""
    return ranked_documents(read_documents(spark, folder), read_benchmark(spark, folder))
