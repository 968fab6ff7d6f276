"""Row validation before loading: a rejection reason per parsed row, or none.

Rules, first match wins: malformed, missing_customer_id, invalid_amount (NULL,
NaN or infinite), missing_purchase_date, too_long (full name or e-mail over 255
code points). Currency plays no part; negative and zero amounts are valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.fields import full_name

MAX_TEXT = 255

MALFORMED = "malformed"
MISSING_CUSTOMER_ID = "missing_customer_id"
INVALID_AMOUNT = "invalid_amount"
MISSING_PURCHASE_DATE = "missing_purchase_date"
TOO_LONG = "too_long"

REASONS = (MALFORMED, MISSING_CUSTOMER_ID, INVALID_AMOUNT, MISSING_PURCHASE_DATE, TOO_LONG)


def too_long(text: Column, limit: int = MAX_TEXT) -> Column:
    """True when a string is longer than `limit` code points; NULL is never too long."""
    return F.coalesce(F.char_length(text) > limit, F.lit(False))


def reject_reason(row_malformed: Column = None) -> Column:
    """The first rejection rule a parsed row breaks, or NULL when it is valid."""
    malformed = F.col("malformed") if row_malformed is None else row_malformed
    amount = F.col("amount")
    bad_amount = amount.isNull() | F.isnan(amount) | (F.abs(amount) == float("inf"))
    name = full_name(F.col("first_name"), F.col("last_name"))
    return (
        F.when(malformed, F.lit(MALFORMED))
        .when(F.col("customer_id").isNull(), F.lit(MISSING_CUSTOMER_ID))
        .when(bad_amount, F.lit(INVALID_AMOUNT))
        .when(F.col("purchase_date").isNull(), F.lit(MISSING_PURCHASE_DATE))
        .when(too_long(name) | too_long(F.col("email")), F.lit(TOO_LONG))
    )


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Add `reject_reason` to parsed rows."""
    return parsed.withColumn("reject_reason", reject_reason())


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): the rows without and with a rejection reason.

    Together they are exactly the input rows. Persist the input first when both
    halves are written, so the source is scanned once.
    """
    reasoned = with_reject_reason(parsed)
    valid = reasoned.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = reasoned.where(F.col("reject_reason").isNotNull())
    return valid, rejected
