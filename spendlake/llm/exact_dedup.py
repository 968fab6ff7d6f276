"""Finds exact copies of texts, shuffling only rows that may have one.

Texts are equal when they are the same after lower-casing A to Z; of equal ones
the row with the largest id stays. Two passes over the texts' digests decide
which rows have to meet at all:

1. Every digest sets one bit in one of many 64-bit cells. A cell in which fewer
   bits are set than digests fell holds a bit that was hit twice. A second
   filter keeps one bit for each cell of that kind.
2. Rows whose cell is not in that filter have no copy and pass straight through.
   The others, true copies and a few percent of the rest, are grouped by digest.

The second filter is broadcast; it takes at most MOST_CELLS / 8 bytes. In tables
with more rows than that, more rows have to be grouped, and results stay exact.

Null texts count as empty. Rows without an id give way to those with one. Of rows
that agree in id and text, one stays. An empty table gives an empty result. Other
columns play no part.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read_documents, saved

# A filter of as many bits takes 128 MB.
MOST_CELLS = 1 << 30
# Cells in one row of the filter: the bits that bitmap_construct_agg holds.
CELLS_PER_ROW = 1 << 15
# Groups with more than one in so many rows are joined apart from the others.
LARGE_GROUP_IN = 1000


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it was."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def cell_count(rows: int) -> int:
    """A power of two: a cell per row, within bounds."""
    return min(max(1 << max(rows - 1, 0).bit_length(), CELLS_PER_ROW), MOST_CELLS)


def repeated_cells(digests: DataFrame, cells: int) -> DataFrame:
    """(part, bits): a filter of the cells in which some bit was hit more than once."""
    place = digests.select(F.pmod(F.xxhash64("digest"), F.lit(64 * cells)).alias("place"))
    hit = place.groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("seen"), F.count(F.lit(1)).alias("rows")
    )
    again = hit.where(F.bit_count("seen") < F.col("rows"))
    return again.groupBy(F.expr(f"cell DIV {CELLS_PER_ROW}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("cell") % CELLS_PER_ROW).alias("bits")
    )


def with_possible_copies(rows: DataFrame, repeated: DataFrame, cells: int) -> DataFrame:
    """`rows` with `possible`: whether another row may have the same digest."""
    cell = F.shiftright(F.pmod(F.xxhash64("digest"), F.lit(64 * cells)), 6)
    byte = F.conv(F.hex(F.expr(f"substring(bits, CAST(cell % {CELLS_PER_ROW} DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    bit = F.expr("CAST(cell % 8 AS INT)")
    placed = rows.withColumn("cell", cell).withColumn("part", F.expr(f"cell DIV {CELLS_PER_ROW}"))
    tested = placed.join(F.broadcast(repeated), "part", "left")
    return tested.withColumn("possible", F.coalesce(F.getbit(byte, bit) == 1, F.lit(False))).drop("cell", "part", "bits")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the id of the row that stays of its group, the group's size, whether it stays itself, and the digest."""
    digests = saved(
        docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text_digest(F.col(text_col)).alias("digest")),
        "text-digests",
    )
    total = digests.count()
    cells = cell_count(total)
    rows = with_possible_copies(digests, saved(repeated_cells(digests, cells), "repeated-cells"), cells)
    possible = rows.where("possible").drop("possible")
    groups = saved(
        possible.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")),
        "copy-groups",
    )
    # There are fewer than LARGE_GROUP_IN of these, whatever the table holds.
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUP_IN > total))
    small = groups.where(F.col("group_size") * LARGE_GROUP_IN <= total)
    alone = rows.where("NOT possible").select("id", "row", "digest", F.struct("id", "row").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    found = alone.unionByName(possible.join(large, "digest")).unionByName(
        possible.join(large.select("digest"), "digest", "left_anti").join(small, "digest")
    )
    return found.select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts."""
    rows = docs.select(F.struct("*").alias("document"), text_digest(F.col(text_col)).alias("digest"))
    digests = saved(rows.select("digest"), "text-digests")
    cells = cell_count(digests.count())
    rows = with_possible_copies(rows, saved(repeated_cells(digests, cells), "repeated-cells"), cells)
    # A row without an id is less than any other, and max_by skips what has no order at all.
    order = F.struct(F.col("document")[id_col])
    met = rows.where("possible").groupBy("digest").agg(F.max_by("document", order).alias("document"))
    return rows.where("NOT possible").select("document.*").unionByName(met.select("document.*"))


def exact_copy_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the `documents` are exact copies, and of which row that stays."""
    copies = exact_copies(read_documents(spark, folder))
    return copies.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
