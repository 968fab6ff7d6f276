"""Writing to relational tables over JDBC.

Overwrites truncate the table instead of dropping it, so the declared column
types (DECIMAL(18,2), VARCHAR(255), timestamps) and keys survive; rows are sent
in parallel batches, one connection per partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.validate import too_long
from spendlake.schemas import SUMMARY_COLUMNS
from spendlake.sources.jdbc import read_table_in_ranges


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 10000,
    partitions: int | None = None,
    properties: dict | None = None,
) -> None:
    """Write `df` to `table`: truncate-and-load by default, `append` on request."""
    if partitions:
        df = df.repartition(partitions)
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", True)
        .mode(mode)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def export_summary(
    spark: SparkSession,
    summary: DataFrame,
    url: str,
    table: str,
    partitions: int = 8,
    properties: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Replace the rows of a summary table and read it back.

    Rows whose name or e-mail exceed the table's 255 characters are not written;
    they are returned as the refused rows. Returns (table read back, refused).
    """
    fits = ~(too_long(F.col("full_name")) | too_long(F.col("email")))
    ok = summary.where(fits).select(*SUMMARY_COLUMNS)
    refused = summary.where(~fits)
    write_table(ok, url, table, "overwrite", partitions=partitions, properties=properties)
    back = read_table_in_ranges(spark, url, table, "customer_id", partitions, properties)
    return back.select(*SUMMARY_COLUMNS), refused
