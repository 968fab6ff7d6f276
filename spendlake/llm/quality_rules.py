"""A ledger of quality rules: each rule is evaluated once, policies choose later.

Every document gets its measurements and one number whose bits say which rules
it fails. A policy is a named version of a set of rules; applying one is a
bitwise AND with the ledger, and so is asking what a rule rejects alone. Texts
are not read again for a new policy.

Null and blank texts have no words; they fail the rule on few words. Repeated
rows get equal entries. An empty table gives an empty ledger. Other columns are
ignored. Everything runs as built-in column functions within a row, without a
shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import let, read_documents

SPACE = r"[\x20\x09-\x0D]"

# Rule -> when a document fails it, over the ledger's measurements. The order fixes the bits: append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "duplicate_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
}

# Policy version -> the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2024-1": tuple(RULES),
}
CURRENT_POLICY = "2024-1"


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def windows(h):
        pairs = F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b))
        triples = F.zip_with(pairs, F.slice(h, 3, F.size(h)), lambda ab, c: F.xxhash64(ab, c))
        return F.slice(triples, 1, F.greatest(F.size(h) - 2, F.lit(0)))

    def covered(starts):
        """Three words from each start, counting overlaps once."""
        return let(F.sort_array(starts), lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, step: total + step,
        ))

    def places(w):
        """Starts of the windows whose hash has a neighbour in sorted order."""
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: F.transform(
            F.filter(o, lambda x, k: (x.h == F.get(o, k + 1).h) | F.coalesce(x.h == F.get(o, k - 1).h, F.lit(False))),
            lambda x: x.i,
        ))

    def count(w):
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(places(w)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements that the rules use."""
    text = F.coalesce(text_col, F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    found = F.struct(
        of_words.alias("w"),
        of_lines.alias("l"),
        (F.length(text) - count(SPACE)).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
    )
    # inline() computes the measurements once; rules on them are not pushed below it.
    rows = docs.select(F.col(id_col).alias("id"), F.inline(F.array(found)))
    return rows.select(
        F.col("id").alias(id_col),
        "w.n_words",
        F.col("word_chars").cast("long").alias("word_chars"),
        "n_symbols",
        (F.col("l.n_lines") - F.col("l.distinct")).alias("n_dup_lines"),
        "w.n_repeat_words",
        "l.n_lines",
        "n_capitals",
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements and `failures`, one bit per rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, fails in enumerate(RULES.values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measured(docs, id_col, text_col).withColumn("failures", failures)


def fails(policy: str) -> Column:
    """Whether a ledger entry fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    mask = policy_mask(policy)
    failed = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    patterns = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        patterns.select("failed", "n", rules)
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("documents"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"),
        )
    )


def quality_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the current policy keeps it."""
    ledger = rule_ledger(read_documents(spark, folder))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails(CURRENT_POLICY)).alias("kept"), "failures",
    )
