"""Reports over a loaded lake instead of the landing tables.

The landing-table reports re-derive silver and gold from every object line,
which defines them exactly but scans the whole line history each time. Once a
lake is loaded, the same reports read the published silver, gold, quarantine,
outcome counts and summary: day filters become partition filters, superseded
versions are pruned at the scan, and no line is parsed again. Each function
takes the lake root and applies the same operator as its landing-table twin.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.quality import check_summary
from spendlake.operators.ranking import top_customers, top_customers_per_day
from spendlake.operators.rollup import fold_gold
from spendlake.plans.spend import daily_spend
from spendlake.sources.lake import (
    read_gold,
    read_outcomes,
    read_quarantine,
    read_silver,
    read_summary,
)


def daily_usd_spend(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Per ingestion day: purchases, distinct customers, refunds and AUD spend."""
    return daily_spend(read_silver(spark, root, days=days))


def top_customers_by_day(spark: SparkSession, root: str, days=None, n: int = 5) -> DataFrame:
    """Per ingestion day, the `n` customers with the highest day total."""
    return top_customers_per_day(read_gold(spark, root, days), n)


def top_customers_by_spend(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The `n` highest lifetime totals in the published summary."""
    return top_customers(read_summary(spark, root), n)


def rebuild_summary_from_gold(spark: SparkSession, root: str) -> DataFrame:
    """The summary rebuilt from every gold day, without the prior baseline."""
    return fold_gold(read_gold(spark, root))


def reject_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (ingestion day, outcome) over the current versions."""
    return (
        read_outcomes(spark, root)
        .groupBy("ingestion_date", "outcome")
        .agg(F.sum("row_count").cast("bigint").alias("row_count"))
    )


def rejected_rows(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The quarantine of the current versions, optionally for some days only."""
    return read_quarantine(spark, root, days=days).select(
        F.col("source_file_id").alias("file_id"),
        "line_no",
        "object_key",
        "ingestion_date",
        "line",
        "reject_reason",
    )


def summary_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the published summary that break the table's constraints."""
    return check_summary(read_summary(spark, root))
