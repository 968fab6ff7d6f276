"""Removes passages that earlier documents already hold, in runs of lines.

Texts are cut into chunks of lines at borders that depend on the lines alone. A
line with CHUNK_WORDS words is a chunk by itself. Among shorter ones (headings,
lists, menus, code) a hash rolls over the lines' hashes, and a chunk may start
at every line where it has no peak; it ends at the first border behind which it
has CHUNK_WORDS words. Chunks may overlap, and every shared passage of more than
`min_words` words holds at least one that is the same wherever the passage stands.

Chunks that occur in several documents are compared by their bytes and then serve
as seeds: each grows, line by line, over the lines around it that the first
document with the chunk also has there. What grows together is a run, and runs
with more than `min_words` words go.

Words are runs of characters other than white space. Blank lines have none: they
do not part a passage, and go with the line they follow.

A chunk counts as repeated in every document but the one with the lowest id.
One that occurs only within one document stays, and so does a short repeated
line by itself. Null texts stay null; a text that is wholly repeated becomes
empty. Rows that share an id are one document, so none of them loses text to
another. Rows without an id come after all others. An empty table gives an empty
result. Other columns pass through untouched, whatever their names.

Everything runs as built-in column functions. Chunks are computed once and
written out. A Bloom filter over their hashes tells which of them may occur again,
and only those are shuffled. Chunks that very many documents hold meet their
first document in a broadcast join, so no task gathers them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlake.llm.common import let, read_documents, row_key, saved
from spendlake.llm.exact_dedup import LARGE_GROUP_IN, cell_count, repeated_cells, with_possible_copies
from spendlake.llm.quality_rules import SPACE

# Repeated runs must have more words than this to go.
MIN_WORDS = 50
# Chunks have at least so many words.
CHUNK_WORDS = 8


def line_chunks(text: Column, least: int) -> Column:
    """The chunks of a text: start and stop line, the lines with words, and the short lines before and after."""

    def of_lines(lines):
        # No chunk needs more than `least` words of a line, so counting ends there.
        words = lambda line: F.size(F.filter(F.split(line, SPACE + "+", least + 2), lambda w: w != ""))
        facts = F.transform(lines, lambda line, at: F.struct(at.alias("at"), line.alias("line"), words(line).alias("words"), F.xxhash64(line).alias("hash")))
        return let(F.filter(facts, lambda f: f.words > 0), lambda f: let(rolled(f, F.size(lines)), of_filled))

    def rolled(filled, end):
        following = lambda i: F.get(filled, i + 1)
        return F.transform(
            filled,
            lambda f, i: F.struct(
                f.at.alias("at"), f.line.alias("line"), f.words.alias("words"), f.hash.alias("hash"),
                F.coalesce(following(i).at, end).alias("stop"),
                F.xxhash64(f.hash, following(i).hash).alias("rolled"),
            ),
        )

    def of_filled(filled):
        def is_border(i):
            before, here, after = F.get(filled, i - 1), F.get(filled, i), F.get(filled, i + 1)
            long = (before.words >= least) | (here.words >= least)
            return F.coalesce(long | (here.rolled <= before.rolled) | (here.rolled <= after.rolled), F.lit(True))

        def part(i):
            """From one border to the next: two peaks never follow each other, so these are one or two lines."""
            lines = F.when(is_border(i + 1), 1).otherwise(2)
            return let(lines, lambda n: F.struct(i.alias("first"), n.alias("lines"), (F.get(filled, i).words + F.when(n == 2, F.get(filled, i + 1).words).otherwise(0)).alias("words")))

        borders = F.filter(F.transform(filled, lambda _, i: F.when(is_border(i), i)), lambda i: i.isNotNull())
        return let(F.transform(borders, part), lambda parts: of_parts(filled, parts))

    def of_parts(filled, parts):
        def reach(around):
            none = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
            add = lambda so_far, p: F.struct((so_far.lines + p.lines).alias("lines"), (so_far.words + p.words).alias("words"))
            return F.aggregate(around, none, lambda so_far, p: F.when(so_far.words >= least, so_far).otherwise(add(so_far, p)))

        def short(around):
            """The lines up to the first that is a chunk by itself."""
            long = lambda a: F.array_position(F.transform(a, lambda f: f.words >= least), True).cast("int")
            return let(around, lambda a: F.slice(a, 1, F.when(long(a) > 0, long(a) - 1).otherwise(F.size(a))))

        def chunk(first, lines):
            edge = 2 * least
            before = short(F.reverse(F.slice(filled, F.greatest(first + 1 - edge, F.lit(1)), F.least(first, F.lit(edge)))))
            after = short(F.slice(filled, first + lines + 1, edge))
            return F.struct(
                F.get(filled, first).at.alias("start"),
                F.get(filled, first + lines - 1).stop.alias("stop"),
                F.array_join(F.slice(filled, first + 1, lines).line, "\n").alias("text"),
                F.transform(before, lambda f: F.struct(f.at.alias("at"), f.hash.alias("hash"))).alias("before"),
                F.transform(after, lambda f: F.struct(f.stop.alias("at"), f.hash.alias("hash"))).alias("after"),
            )

        whole = lambda p, k: let(reach(F.slice(parts, k + 1, least)), lambda r: F.when(r.words >= least, chunk(p.first, r.lines)))
        return F.filter(F.transform(parts, whole), lambda c: c.isNotNull())

    return let(F.split(text, "\n", -1), of_lines)


def grown(edge: Column, around: Column, first: Column) -> Column:
    """Where a chunk's edge gets to over the lines `around` it that the first document also has, by their hashes `first`."""
    same = F.zip_with(around, first, lambda a, b: F.coalesce(a.hash == b, F.lit(False)))
    lines = F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1
    return F.coalesce(F.get(around, lines - 1).at, edge)


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """(key, start, stop): where documents hold a chunk that one before them also holds, with the equal lines around it."""
    total = chunks.count()
    cells = cell_count(total)
    again = with_possible_copies(chunks, saved(repeated_cells(chunks, cells), "repeated-chunk-cells"), cells).where("possible")
    hashes = lambda around: F.transform(around, lambda f: f.hash).alias(around)
    held = again.groupBy("digest").agg(
        F.min(F.when(F.col("key.id").isNotNull(), F.struct(F.col("key.id").alias("id"), hashes("before"), hashes("after")))).alias("first"),
        F.max("key.id").alias("high"),
        F.max(F.col("key.id").isNull()).alias("unnamed"),
        F.count(F.lit(1)).alias("places"),
        (F.min("text") == F.max("text")).alias("same_bytes"),  # a hash that two texts share removes neither
    )
    repeated = saved(held.where("same_bytes AND first IS NOT NULL AND (first.id != high OR unnamed)").select("digest", "first", "places"), "repeated-chunks")
    # There are fewer than LARGE_GROUP_IN of these, whatever the table holds.
    common = F.broadcast(repeated.where(F.col("places") * LARGE_GROUP_IN > total))
    others = again.join(common.select("digest"), "digest", "left_anti").join(repeated.where(F.col("places") * LARGE_GROUP_IN <= total), "digest")
    found = again.join(common, "digest").unionByName(others).where(F.col("key.id").isNull() | (F.col("key.id") > F.col("first.id")))
    return found.select("key", grown(F.col("start"), F.col("before"), F.col("first.before")).alias("start"), grown(F.col("stop"), F.col("after"), F.col("first.after")).alias("stop"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, runs): the runs of repeated lines of each document that has any, in order."""
    # Short enough for every shared passage with more than `min_words` words to hold a whole chunk.
    least = min(CHUNK_WORDS, min_words // 7 + 1)
    rows = docs.where(F.col(text_col) != "").select(row_key(id_col, text_col).alias("key"), line_chunks(F.col(text_col), least).alias("chunks"))
    chunks = saved(rows.select("key", F.inline("chunks")).withColumn("digest", F.xxhash64("text")), "line-chunks")
    found = repeated_chunks(chunks).distinct()
    in_order = Window.partitionBy("key").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("lines"))
    )
    return runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "lines"))).alias("runs"))


def long_runs(text: Column, runs: Column, min_words: int) -> Column:
    """The runs with more than `min_words` words, and their words."""

    def counted(lines):
        words = lambda r: F.size(F.filter(F.split(F.array_join(F.slice(lines, r.start + 1, r.lines), "\n"), SPACE + "+"), lambda w: w != ""))
        return F.filter(F.transform(runs, lambda r: F.struct(r.start.alias("start"), r.lines.alias("lines"), words(r).alias("words"))), lambda r: r.words > min_words)

    return F.when(runs.isNotNull(), let(F.split(text, "\n", -1), counted))


def without_runs(text: Column, runs: Column) -> Column:
    """The text without the given runs of lines."""

    def kept(lines):
        def gap(k):
            start = F.coalesce(F.get(runs, k - 1).start + F.get(runs, k - 1).lines, F.lit(0))
            stop = F.coalesce(F.get(runs, k).start, F.size(lines))
            return F.slice(lines, start + 1, stop - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap)), "\n")

    return F.when(runs.isNull(), text).otherwise(let(F.split(text, "\n", -1), kept))


def marked(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """(row, runs): every row of `docs` with the runs to remove, or null."""
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    rows = rows.join(repeated_runs(docs, min_words, id_col, text_col), "key", "left")
    return rows.select("row", long_runs(F.col("row")[text_col], F.col("runs"), min_words).alias("runs"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with repeated passages cut out of the text."""
    rows = marked(docs, min_words, id_col, text_col)
    columns = [F.col("row")[c].alias(c) if c != text_col else without_runs(F.col("row")[c], F.col("runs")).alias(c) for c in docs.columns]
    return rows.select(*columns)


def passages_removed(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the text left, and the lines, words and runs that went."""
    rows = marked(docs, min_words, id_col, text_col)
    total = lambda field: F.coalesce(F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r[field]), F.lit(0))
    return rows.select(
        F.col("row")[id_col].alias(id_col),
        without_runs(F.col("row")[text_col], F.col("runs")).alias(text_col),
        total("lines").alias("lines_removed"),
        total("words").alias("words_removed"),
        F.coalesce(F.transform("runs", lambda r: F.struct(r.start.alias("first_line"), r.lines.alias("lines"))), F.array().cast("array<struct<first_line: int, lines: int>>")).alias("removed"),
    )


def line_dedup_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that documents before it already hold."""
    return passages_removed(read_documents(spark, folder))
