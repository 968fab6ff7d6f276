"""Top-k reports. The limit here is the feature: a top-five list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_customers(summary: DataFrame, n: int = 5) -> DataFrame:
    """The `n` highest totals, NULL totals last, ties to the smaller customer_id.

    Plans as TakeOrderedAndProject: each partition keeps its own top `n` and only
    those rows reach the final merge, so there is no global sort.
    """
    return (
        summary.orderBy(F.col("total_spent_aud").desc_nulls_last(), F.col("customer_id").asc())
        .limit(n)
        .select("customer_id", "full_name", "email", "total_spent_aud")
    )


def top_customers_per_day(gold: DataFrame, n: int = 5) -> DataFrame:
    """Per ingestion day, the `n` customers with the highest day total.

    The day total sums a customer's gold rows over its identities. The rank
    filter lets Spark insert a partial per-partition group limit before the
    shuffle, so a day with many customers is trimmed map-side.
    """
    day_totals = gold.groupBy("ingestion_date", "customer_id").agg(
        F.sum("total_spent_aud").alias("day_total")
    )
    w = Window.partitionBy("ingestion_date").orderBy(
        F.col("day_total").desc(), F.col("customer_id").asc()
    )
    return (
        day_totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "ingestion_date",
            F.col("rank").cast("int").alias("rank"),
            "customer_id",
            F.col("day_total").cast("decimal(38,6)").alias("day_total"),
        )
    )
