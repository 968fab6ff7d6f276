"""SimHash near-duplicate groups over a corpus.

A text's fingerprint has 64 bits; each is set when more than half of the hashes
of its word shingles have it. Two fingerprints link when at most `radius` bits
differ, and linked fingerprints form groups, through any number of steps.

Distances are computed bit-sliced: a block of fingerprints is stored as 64 bit
planes, so that one machine word holds the same bit of 64 fingerprints, and
carry-save counters add up differing bits for all of them at once. A block is
given up as soon as every distance in it is over the radius.

Finding candidates is exact. With 16-bit quarters and a radius of 2, two linked
fingerprints agree in at least two quarters, so each is compared within the six
groups that share a pair of quarters with it. Groups of any size are cut into
tiles that are compared two at a time, and each comparison returns a spanning
forest of the links, never all pairs. Equal fingerprints are compared once.

Null and blank texts have fingerprint zero and link like any other. Rows that
repeat an id and a text are one document. Rows without an id come last: they name
a group only if no other row does. An empty table gives an empty result.
Other columns pass through untouched, whatever their names.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.llm.common import read_documents, row_key, saved
from spendlake.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Shingles whose hashes are held at a time.
HASH_BATCH = 1 << 16
# Fingerprints on each side of a comparison of two tiles.
TILE = 2048
# Small groups are compared together until a block has so many fingerprints.
BLOCK = 1024

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as an unsigned 64-bit number."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    total, counts = len(words) - k + 1, np.zeros(64, np.int64)
    hashed = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    for at in range(0, total, HASH_BATCH):
        h = np.fromiter(hashed, "<u8", min(HASH_BATCH, total - at))
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(key, fingerprint) of every document, as a written table."""
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["key"], T.StructField("fingerprint", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values.view(np.int64))], schema.names)

    return saved(rows.mapInArrow(sign, schema), "fingerprints")


def _exceeding(digits: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """The pairs whose bit-sliced count is over the radius."""
    greater, equal = over, ~over
    for place in reversed(range(len(digits))):
        if not radius >> place & 1:
            greater = greater | equal & digits[place]
            equal = equal & ~digits[place]
        else:
            equal = equal & digits[place]
    return greater


def near_pairs(values: np.ndarray, radius: int) -> np.ndarray:
    """A bit matrix, 64 columns to a word: which fingerprints lie within the radius of each other."""
    n, width = len(values), -(-len(values) // 64)
    padded = np.zeros(width * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").copy(order="C").view(np.uint64)
    flips = np.where(bits[:n].T.astype(bool), _ALL, np.uint64(0))
    padding = np.packbits(np.arange(width * 64) >= n, bitorder="little").view(np.uint64)
    near = np.zeros((n, width), np.uint64)
    for at in range(0, n, 64):
        rows = min(64, n - at)
        over = np.tile(padding, (rows, 1))
        over[np.arange(rows), at // 64] |= np.uint64(1) << np.arange(rows, dtype=np.uint64)  # itself
        digits = [np.zeros_like(over) for _ in range((radius + 1).bit_length())]
        for plane in range(0, 64, 2):
            a = planes[plane] ^ flips[plane, at : at + rows, None]
            b = planes[plane + 1] ^ flips[plane + 1, at : at + rows, None]
            half = digits[0] ^ a
            carry = digits[0] & a | half & b
            digits[0] = half ^ b
            for place in range(1, len(digits)):
                digits[place], carry = digits[place] ^ carry, digits[place] & carry
            over |= carry
            if plane % 8 == 6 and (_exceeding(digits, over, radius) == _ALL).all():
                break
        near[at : at + rows] = ~_exceeding(digits, over, radius)
    return near


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the lowest one of its group within the block."""
    near = near_pairs(values, radius)
    unseen = np.ones(len(values), bool)
    members, lowest = [], []
    for seed in np.flatnonzero(near.any(axis=1)):
        if not unseen[seed]:
            continue
        group, fresh = [seed], np.array([seed])
        unseen[seed] = False
        while len(fresh):
            reached = np.bitwise_or.reduce(near[fresh], axis=0)
            fresh = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(values)].astype(bool) & unseen)
            unseen[fresh] = False
            group.extend(fresh)
        found = values[group].view(np.int64)
        members.append(found[found != found.min()])
        lowest.append(np.full(len(members[-1]), found.min()))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *members]), np.concatenate([empty, *lowest])


def fingerprint_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (u, v) that join the fingerprints of each group; `distinct` has each fingerprint once."""
    quarters = radius + 2
    cuts = [64 * i // quarters for i in range(quarters + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in pair) for pair in combinations(range(quarters), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    banded = distinct.select("fingerprint", shared.alias("s")).select("fingerprint", "s.*")
    large = banded.groupBy("band", "bits").count().where(F.col("count") > tile)
    large = large.select("band", "bits", F.ceil(F.col("count") / tile).alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1)))
    dealt = banded.join(large, ["band", "bits"], "left").select("fingerprint", "band", "bits", own.alias("own"), F.coalesce("tiles", F.lit(1)).alias("tiles"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    place = ["band", "bits", "low", "high"]
    dealt = dealt.select("fingerprint", "band", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    grouped = dealt.repartition(*place).sortWithinPartitions(*place)
    grouped = grouped.select("fingerprint", F.xxhash64(*place).alias("place"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(values):
            u, v = spanning_links(np.unique(values).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        values, places = np.zeros(0, np.int64), np.zeros(0, np.int64)
        block: list[np.ndarray] = []
        for b in batches:
            values = np.concatenate([values, b.column(0).to_numpy(zero_copy_only=False)])
            places = np.concatenate([places, b.column(1).to_numpy(zero_copy_only=False)])
            starts = np.flatnonzero(np.diff(places, prepend=places[:1] + 1)) if len(places) else []
            for start, stop in zip(starts, starts[1:]):  # the last group may go on in the next batch
                if stop - start > 1:
                    block.append(values[start:stop])
                    if sum(map(len, block)) >= BLOCK:
                        yield links(np.concatenate(block))
                        block = []
            if len(places):
                values, places = values[starts[-1] :], places[starts[-1] :]
        if len(values) > 1:
            block.append(values)
        if block:
            yield links(np.concatenate(block))

    return grouped.mapInArrow(compare, "u long, v long")


def near_duplicate_groups(signed: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, first): the first document, by id, of the group that each fingerprint is in."""
    named_first = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")  # rows without an id come last
    firsts = signed.groupBy("fingerprint").agg(F.min(named_first).alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), radius))
    rooted = firsts.join(roots, firsts.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.select("fingerprint", "root").join(lowest, "root").select("fingerprint", F.col("first.key").alias("first"))


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's id and fingerprint, and the lowest id in its group."""
    signed = fingerprints(docs, shingle_words, id_col, text_col)
    groups = near_duplicate_groups(signed, radius)
    return signed.join(groups, "fingerprint").select(
        F.col("key.id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def keep_first_of_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of `docs` without near duplicates: each group keeps the document with its lowest id."""
    signed = fingerprints(docs, shingle_words, id_col, text_col)
    kept = near_duplicate_groups(signed, radius).select(F.col("first").alias("key")).distinct()
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its lowest doc_id."""
    return near_duplicate_components(read_documents(spark, folder))
