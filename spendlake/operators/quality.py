"""Table constraints and staging checks, returning the violating rows.

The summary table declares customer_id unique and not NULL, names and e-mails
of at most 255 characters, and money as DECIMAL(18,2). An empty result means a
table may be published or exported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.validate import too_long

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
NAME_TOO_LONG = "name_too_long"
EMAIL_TOO_LONG = "email_too_long"
MONEY_TOO_LARGE = "money_too_large"


def check_summary(summary: DataFrame) -> DataFrame:
    """One row per (customer_id, violation) that occurs.

    null_key appears once for all rows without a key; duplicate_key for keys on
    more than one row (a grouped count, combined map-side); name_too_long and
    email_too_long for strings over 255 code points.
    """
    keys = summary.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    by_key = keys.select(
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.lit(NULL_KEY))
        .when(F.col("n") > 1, F.lit(DUPLICATE_KEY))
        .alias("violation"),
    ).where(F.col("violation").isNotNull())
    long_text = summary.select(
        "customer_id",
        F.explode(
            F.array(
                F.when(too_long(F.col("full_name")), F.lit(NAME_TOO_LONG)),
                F.when(too_long(F.col("email")), F.lit(EMAIL_TOO_LONG)),
            )
        ).alias("violation"),
    ).where(F.col("violation").isNotNull())
    return by_key.unionByName(long_text).distinct()


def check_staging_rows(staging: DataFrame) -> DataFrame:
    """Staging rows that cannot merge cleanly, with the first problem that applies:
    null_key, too_long or null_total. Repeated rows give repeated output rows."""
    problem = (
        F.when(F.col("customer_id").isNull(), F.lit("null_key"))
        .when(too_long(F.col("full_name")) | too_long(F.col("email")), F.lit("too_long"))
        .when(F.col("total_spent_aud").isNull(), F.lit("null_total"))
    )
    return staging.withColumn("problem", problem).where(F.col("problem").isNotNull())


def unfit_customers(rows: DataFrame) -> DataFrame:
    """The customers of some rows, as (customer_id, violation): their money does not fit."""
    return rows.select(F.col("customer_id").cast("bigint").alias("customer_id"), F.lit(MONEY_TOO_LARGE).alias("violation")).distinct()
