"""Aggregations: the gold day rollup and the per-customer folds behind the summary.

All are grouped aggregates with map-side partial aggregation, so a hot customer
(a house account on a tenth of all purchases) is pre-combined in every map task
before the shuffle and never lands whole in one task. Identities are chosen with
`min(struct(...))`, which is a partial aggregate too and orders NULLs first and
strings by code point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.fields import exact_aud, sum_aud, to_cents
from spendlake.operators.transforms import with_date_parts
from spendlake.schemas import GOLD_COLUMNS

GOLD_KEYS = ("ingestion_date", "customer_id", "full_name", "email")


def summarize_customers(silver: DataFrame) -> DataFrame:
    """Gold rows: per (ingestion_date, customer_id, full_name, email) the AUD total
    (exact sum of amounts rounded half up to six places), first and last purchase
    date, plus the day's year, month and day. `ingestion_date` is kept as a column.
    """
    rolled = silver.groupBy(*GOLD_KEYS).agg(
        sum_aud(exact_aud(F.col("amount"))).alias("total_spent_aud"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
    )
    return with_date_parts(rolled).select(*GOLD_COLUMNS, "ingestion_date")


def with_gold_day(gold: DataFrame) -> DataFrame:
    """Add `ingestion_date` rebuilt from gold's year, month and day columns."""
    if "ingestion_date" in gold.columns:
        return gold
    return gold.withColumn("ingestion_date", F.make_date("year", "month", "day"))


def staged_totals(gold: DataFrame, money: str = "decimal(18,2)") -> DataFrame:
    """Gold rows with their total rounded half up to cents, as staging holds them.

    A total that gold could not hold is an error, as it must not count as nothing."""
    total = F.coalesce("total_spent_aud", F.raise_error(F.lit("a gold total is too large for money")))
    return gold.withColumn("total_spent_aud", to_cents(total, money))


def fold_by_customer(rows: DataFrame, order_first: str, count_as: str = None, money: str = "decimal(18,2)") -> DataFrame:
    """Fold keyed rollups into one row per customer_id.

    Totals are summed (NULL when every total is NULL), dates widened ignoring
    NULLs, and full_name and email taken together from the row least by
    (`order_first`, first_purchase_date, full_name, email), NULLs first. Rows
    with a NULL customer_id are left out. Adds a row count when `count_as` is set.
    """
    pick = F.struct(order_first, "first_purchase_date", "full_name", "email")
    aggs = [
        F.sum("total_spent_aud").cast(money).alias("total_spent_aud"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.min(pick).alias("_pick"),
    ]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    folded = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)
    cols = [
        "customer_id",
        F.col("_pick.full_name").alias("full_name"),
        F.col("_pick.email").alias("email"),
        "total_spent_aud",
        "first_purchase_date",
        "last_purchase_date",
    ]
    if count_as:
        cols.append(count_as)
    return folded.select(*cols)


def fold_gold(gold: DataFrame, money: str = "decimal(18,2)") -> DataFrame:
    """Rebuild the summary from gold: totals rounded to cents per gold row, then
    summed; identity from the earliest ingestion day's least row."""
    return fold_by_customer(staged_totals(with_gold_day(gold), money), "ingestion_date", money=money)


def fold_staging(staging: DataFrame, money: str = "decimal(18,2)") -> DataFrame:
    """Fold keyless staging rows into one row per customer, with `staged_rows`.

    A wider `money` type keeps totals that the summary cannot hold.
    """
    return fold_by_customer(staging, "load_date", count_as="staged_rows", money=money)


def count_and_sum(rows: DataFrame, keys, value: str) -> DataFrame:
    """Per group `row_count` and `total`, the sum of a column of finite doubles.

    Doubles add up differently in a different order, and decimals do not. Values that
    a decimal holds exactly are added as such; the others as decimals too, those of
    each power of ten apart, and the few sums in ascending order.
    """
    number = F.col(value)
    exact = F.when(F.abs(number) < 1e15, number.cast("decimal(38,12)"))
    power = F.when(exact.cast("double").eqNullSafe(number), None).otherwise(F.greatest(F.floor(F.log10(F.abs(number))), F.lit(-300)))
    scaled = F.sum((number / F.pow(F.lit(10.0), F.col("_power"))).cast("decimal(38,20)")).cast("double")
    parts = rows.withColumn("_power", power).groupBy(*keys, "_power").agg(
        F.count(F.lit(1)).alias("_n"),
        F.when(F.col("_power").isNull(), F.sum(exact).cast("double")).otherwise(scaled * F.pow(F.lit(10.0), F.col("_power"))).alias("_sum"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("_power", "_sum")))
    total = F.aggregate(in_order, F.lit(0.0), lambda so_far, part: so_far + part["_sum"])
    return parts.groupBy(*keys).agg(F.sum("_n").alias("row_count"), total.alias("total"))
