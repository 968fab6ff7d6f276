"""Row-level silver transforms: keep one currency, convert, name, stamp the day.

Each step is a DataFrame -> DataFrame function that only builds a plan, so the
same steps serve batch and streaming, and users can mix their own steps in with
`DataFrame.transform`.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.fields import DEFAULT_RATE, full_name

DEFAULT_CURRENCY = "USD"


def filter_by_currency(df: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Keep rows whose currency is exactly `currency`: no trimming, no case folding."""
    return df.where(F.col("currency") == F.lit(currency))


def convert_to_aud(df: DataFrame, conversion_rate: float = DEFAULT_RATE) -> DataFrame:
    """Add `amount_aud` = amount × rate, unrounded, whatever the row's currency."""
    return df.withColumn("amount_aud", F.col("amount") * F.lit(float(conversion_rate)))


def create_full_name(df: DataFrame) -> DataFrame:
    """Add `full_name`: first and last name joined by a space, NULL parts skipped."""
    return df.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))


def add_ingestion_date(df: DataFrame, ingestion_date) -> DataFrame:
    """Add a constant `ingestion_date`, or copy it from a column when given one."""
    if isinstance(ingestion_date, (dt.date, str)):
        value = F.lit(ingestion_date).cast("date")
    else:
        value = ingestion_date
    return df.withColumn("ingestion_date", value)


def apply_all_transformations(
    df: DataFrame,
    ingestion_date,
    currency: str = DEFAULT_CURRENCY,
    conversion_rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Currency filter, AUD conversion, full name and ingestion day, in that order."""
    return (
        df.transform(filter_by_currency, currency)
        .transform(convert_to_aud, conversion_rate)
        .transform(create_full_name)
        .transform(add_ingestion_date, ingestion_date)
    )


def with_date_parts(df: DataFrame, column: str = "ingestion_date") -> DataFrame:
    """Add integer `year`, `month`, `day` of the ingestion day, gold's partition columns."""
    d = F.col(column)
    return (
        df.withColumn("year", F.year(d))
        .withColumn("month", F.month(d))
        .withColumn("day", F.dayofmonth(d))
    )


def show_sample_data(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """A few rows for a preview, in no set order; the caller decides to show them."""
    return df.limit(num_rows)
