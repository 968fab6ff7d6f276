"""Deals documents into shards of equal row counts, keeping linked documents together.

Documents with the same link value (here: equal texts) are neighbours. Balanced
label propagation starts from a spread by hash. In each round every link's
documents are counted per shard, and a document moves towards the shard that
holds most of its neighbours, as far as the shard's quota leaves room; small
groups move as a whole. Documents that leave a shard make room in it, so full
shards exchange documents in equal numbers. Large groups move to shards with free
places as long as there are any, so one larger than a shard fills one after another. Large groups go first, and
small ones find their places in the room that is left.

Propagation moves linked documents only. At the end one distributed sort
numbers the rows of each shard; documents without neighbours, and the few that
a quota turned away, fill the places left. Row counts of shards are then at
most one apart, and slots are gapless from 0. The driver handles counts per
shard only.

Null texts count as empty and link with empty ones. Repeated rows are rows of
their own, linked with each other. An empty table gives an empty result. Columns
other than the id and the text are ignored.

All steps are built-in column functions, joins and aggregates. A link that many
rows share is counted in every task first; its counts, eight numbers at most per
shard count of eight, are joined back, where adaptive execution splits the rows.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlake.llm.common import read_documents, saved

SHARDS = 8
ROUNDS = 8
# Linked documents fill at most this share of a shard's places during propagation.
FILL = 0.98
# Groups above this share of a shard move document by document.
LARGE_GROUP = 1 / 32

_ROW_BITS = 33  # monotonically_increasing_id(): the partition stands above these bits


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)


def _counts(df: DataFrame, column: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    return [found.get(k, 0) for k in range(shards)]


def _drawn(seed: Column) -> Column:
    """A number from 0 to below 1 that `seed` decides."""
    return F.pmod(F.xxhash64(seed), F.lit(1 << 20)) / (1 << 20)


def admitted(left: list[int], asked: dict[tuple[int, int], int]) -> list[float]:
    """The share of the documents asking for each shard that it can take.

    `left` has the free places, `asked` the documents by the shards they leave and
    want. Those that leave make room, as far as they are let in elsewhere.
    """
    shares = [1.0] * len(left)
    for _ in range(1000):
        for k, free in enumerate(left):
            wanted = sum(n for (_, target), n in asked.items() if target == k)
            leaving = sum(n * shares[target] for (source, target), n in asked.items() if source == k)
            shares[k] = min(shares[k], max(free + leaving, 0) / max(wanted, 1))
    return shares


def propagate(linked: DataFrame, rooms: list[int], whole_groups: bool, rounds: int = ROUNDS) -> DataFrame:
    """(node, link, shard) for the linked documents (node, link), after moving them together.

    `rooms` has each shard's free places; the first spread is in proportion.
    """
    start, below = F.lit(0), 0
    for k, room in enumerate(rooms):
        start = F.when(_drawn(F.col("node")) >= below / max(sum(rooms), 1), k).otherwise(start)
        below += room
    state = linked.select("node", "link", start.cast("int").alias("shard"))
    for turn in range(rounds):
        state = saved(state, "shards")
        held_now = _counts(state, "shard", len(rooms))
        fill = max(FILL, sum(held_now) / max(sum(rooms), 1))
        left = [ceil(fill * room) - n for room, n in zip(rooms, held_now)]
        open_shards = [k for k, room in enumerate(left) if room > rooms[k] // 100]
        if whole_groups or not open_shards:
            open_shards = list(range(len(rooms)))
        # Neighbours agree on one order of shards: most documents first, then by hash.
        held = state.groupBy("link", "shard").agg(F.count("*").alias("n"))
        rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        best = held.groupBy("link").agg(F.max(F.when(F.col("shard").isin(open_shards), rank)).alias("best"))
        here = held.select("link", "shard", rank.alias("here")).join(best, "link")
        moves = here.where("best > here").select("link", "shard", F.col("best.shard").alias("target"), "here.n")
        moves = saved(moves, "moves")
        asked = {(r.shard, r.target): r.n for r in moves.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()}
        if not asked:
            break
        share = F.get(F.array(*map(F.lit, admitted(left, asked))), F.col("target"))
        drawn = _drawn(F.xxhash64("link" if whole_groups else "node", F.lit(turn)))
        state = state.join(moves, ["link", "shard"], "left").select(
            "node", "link", F.when(drawn < share, F.col("target")).otherwise(F.col("shard")).alias("shard")
        )
    return state


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`rows` with `rank`, gapless from 0 within each of a few groups, by a distributed sort."""
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", _ROW_BITS)
    firsts = ordered.groupBy(part.alias("part"), group).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("part", group, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per sorted partition and group.
    joined = ordered.withColumn("part", part).join(F.broadcast(firsts), ["part", group])
    return joined.withColumn("rank", F.col("before") + F.col("place") - F.col("first")).drop("part", "place", "first", "before")


def balanced_shards(nodes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`nodes` (node, link, ...) with `shard` and `slot`; `node` is unique."""
    total = nodes.count()
    quotas = [total // shards + (k < total % shards) for k in range(shards)]
    groups = saved(nodes.groupBy("link").agg(F.count("*").alias("n")).where("n > 1 AND link IS NOT NULL"), "groups")
    large, rooms, placed = F.col("n") > LARGE_GROUP * total / shards, quotas, None
    for some, whole in ((groups.where(large), False), (groups.where(~large), True)):
        if not some.isEmpty():
            found = propagate(nodes.select("node", "link").join(some, "link", "left_semi"), rooms, whole)
            rooms = [max(room - n, 0) for room, n in zip(rooms, _counts(found, "shard", shards))]
            placed = found if placed is None else placed.union(found)
    if placed is None:
        placed = nodes.limit(0).select("node", "link", F.lit(0).alias("shard"))
    placed = saved(placed.select("node", "shard"), "placed")
    free = F.coalesce("shard", F.lit(shards)).alias("shard")  # documents without neighbours
    ranked = number_rows(nodes.join(placed, "node", "left").select(nodes["*"], free), "shard", ["link", "node"])
    held = _counts(placed, "shard", shards)
    kept = [min(h, q) for h, q in zip(held, quotas)]
    # Everyone else queues up: first the free documents, then those over the quotas.
    queue, over = [], total - sum(held)
    for h, k in zip(held, kept):
        queue.append(over - k)
        over += h - k
    waits = F.when(F.col("shard") == shards, F.col("rank")).when(
        F.col("rank") >= _by_shard(kept, F.col("shard")), F.col("rank") + _by_shard(queue, F.col("shard"))
    )
    taken, place, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for k in reversed(range(shards)):
        taken = sum(quotas[:k]) - sum(kept[:k])
        place = F.when(F.col("waits") >= taken, F.coalesce(place, F.lit(k)))
        slot = F.when(F.col("waits") >= taken, F.coalesce(slot, F.col("waits") - taken + kept[k]))
    return (
        ranked.withColumn("waits", waits)
        .withColumns({"to": place, "slot": F.coalesce(slot, F.col("rank"))})
        .withColumn("shard", F.coalesce("to", "shard"))
        .drop("waits", "to", "rank")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's size, checksum, shard and slot; equal texts share a shard where it has room."""
    text = F.coalesce(text_col, F.lit(""))
    nodes = docs.select(
        F.monotonically_increasing_id().alias("node"),
        F.unhex(F.md5(text)).alias("link"),
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return balanced_shards(saved(nodes, "nodes"), shards).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight training shards with equal row counts."""
    return shard_documents(read_documents(spark, folder))
