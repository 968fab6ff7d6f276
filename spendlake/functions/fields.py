"""Column expressions that split and type one CSV purchase line.

Typing is done by explicit patterns rather than by the CSV reader's lenient
parsers: Spark's integer cast trims spaces and its date parser accepts
'2024-01-15T…', while a purchase field must match its type exactly or be
flagged. Everything here is a built-in expression, so parsing stays in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# One field after its separating comma: unquoted characters and double-quoted
# stretches in any mix, so that a comma parts fields only outside quotes. A quote
# that is never closed reaches to the end of the line. The line is matched with a
# comma in front, so every match consumes its separator and an empty first field is
# not lost to an empty match. The possessive groups keep long fields off the stack.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

INT_PATTERN = r"^[+-]?[0-9]+$"
# The year 0000 is none.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Flat USD to AUD rate applied to every kept purchase.
DEFAULT_RATE = 1.5

# Decimal or exponent notation, or the literal NaN.
AMOUNT_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a line, split at commas outside double quotes.

    A line without quotes is split at every comma, which is several times faster than the pattern."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ","))


def field(fields: Column, index: int) -> Column:
    """Field `index` (0-based) with quotes dropped; empty or missing gives NULL."""
    raw = F.get(fields, index)
    return F.nullif(F.replace(raw, F.lit('"'), F.lit("")), F.lit(""))


def parse_int32(text: Column) -> Column:
    """Optional sign and digits within the 32-bit range, else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Year-month-day, month and day of one or two digits, if there is such a day; else NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Decimal or exponent notation, or NaN, as a double; else NULL."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, NULL parts skipped, '' if both NULL."""
    return F.concat_ws(" ", first, last)


def exact_aud(amount: Column, rate: float = DEFAULT_RATE) -> Column:
    """The AUD value of an amount as silver holds it (amount × rate, a double),
    rounded half up to six places, as DECIMAL(38,6): gold can be recomputed from silver.
    NULL for a value that the type cannot hold."""
    return (amount * F.lit(float(rate))).try_cast("decimal(38,6)")


def sum_aud(value: Column) -> Column:
    """The exact sum of AUD values, or NULL where money cannot hold one of them or the sum."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.try_sum(value)).cast("decimal(38,6)")


def to_cents(money: Column, kind: str = "decimal(18,2)") -> Column:
    """Money rounded half up to cents, as DECIMAL(18,2) or another type that must hold it."""
    return F.round(money, 2).cast(kind)
