"""Parse purchase lines into the fixed eight-column bronze schema.

The schema is applied on read, never inferred: fields bind by position whatever
the header says. A non-empty field that fails its type becomes NULL and flags
the row as malformed, as does a line with other than eight fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.fields import (
    field,
    parse_amount,
    parse_date,
    parse_int32,
    split_fields,
)
from spendlake.schemas import BRONZE_COLUMNS

_INT_FIELDS = ("customer_id", "purchase_id")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a purchase: line 1 (the header) and blank lines are skipped.

    Lines without a number come from a reader that has skipped the header."""
    return lines.where((F.col("line_no").isNull() | (F.col("line_no") > 1)) & (F.col("line") != ""))


def parse_text_fields(text_rows: DataFrame, field_count_ok: str) -> DataFrame:
    """Type the eight string columns of `text_rows` and add `malformed`.

    `field_count_ok` names a boolean column telling whether the row had exactly
    eight fields. Other columns of `text_rows` are carried along.

    The work is split into projections whose intermediate columns are each used
    several times, so the optimizer keeps them apart instead of inlining one
    regular expression many times into a method too large to compile.
    """
    others = [c for c in text_rows.columns if c not in BRONZE_COLUMNS and c != field_count_ok]
    parsed = text_rows.select(
        *others,
        F.col(field_count_ok).alias("_eight"),
        *[F.col(c).alias("_raw_" + c) for c in BRONZE_COLUMNS],
        *[parse_int32(F.col(c)).alias(c) for c in _INT_FIELDS],
        parse_amount(F.col("amount")).alias("amount"),
        parse_date(F.col("purchase_date")).alias("purchase_date"),
    )
    failed = [
        F.col("_raw_" + c).isNotNull() & F.col(c).isNull()
        for c in (*_INT_FIELDS, "purchase_date", "amount")
    ]
    malformed = ~F.col("_eight")
    for flag in failed:
        malformed = malformed | flag
    typed = {c: F.col(c) for c in (*_INT_FIELDS, "purchase_date", "amount")}
    # The typed row leaves through a one-row `inline`: a Generate that filters on
    # the parsed columns (such as a rejection reason) cannot be pushed below, so
    # each regular expression is evaluated once per line rather than re-inlined
    # into every predicate. Filters on carried columns still reach the scan.
    row = F.struct(
        *[typed.get(c, F.col("_raw_" + c)).alias(c) for c in BRONZE_COLUMNS],
        malformed.alias("malformed"),
    )
    return parsed.select(*others, F.inline(F.array(row)))


def parse_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One parsed row per purchase line: file_id, line_no, the eight fields, malformed.

    Lines are split at commas outside double quotes; quotes are dropped and an
    empty field, quoted or not, is NULL. Nothing is trimmed. With `keep_line`
    the raw text rides along, so a quarantine needs no second pass over lines.
    """
    others = [c for c in lines.columns if keep_line or c != "line"]
    split = data_lines(lines).select(*others, split_fields(F.col("line")).alias("_fields"))
    text = split.select(
        *others,
        *[field(F.col("_fields"), i).alias(name) for i, name in enumerate(BRONZE_COLUMNS)],
        (F.size("_fields") == len(BRONZE_COLUMNS)).alias("_eight"),
    )
    return parse_text_fields(text, "_eight")
