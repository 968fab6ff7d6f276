"""Writers for the lake's layers.

Gold uses dynamic partition overwrite, so a write replaces exactly the days it
produces and leaves every other day in place; a rerun of the same write is
therefore idempotent. What a load reads from objects (silver, quarantine,
outcomes) and versioned outputs (manifest, summary) go to fresh folders and
become visible only through the log.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlake.sources.lake import LOG, LakePaths


def write_parquet_partitioned(
    df: DataFrame, output_path: str, partition_columns=("ingestion_date",), rebalance: bool = False
) -> None:
    """Replace the partitions `df` produces under `output_path`, keeping all others.

    With `rebalance`, rows are first spread by the partition columns with a
    rebalance hint, which adaptive execution splits when a partition is skewed;
    it bounds the number of small files without sending a hot day to one task.
    """
    cols = list(partition_columns)
    if rebalance:
        df = df.hint("rebalance", *cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(output_path)
    )


def write_by_layer_and_day(df: DataFrame, path: str) -> None:
    """Write rows to a fresh folder by layer and ingestion day, sorted by source file.

    Rows that come with each day brought together leave one file per layer and day, or
    several when the day is large, however many objects they came from.
    """
    ordered = df.sortWithinPartitions("layer", "ingestion_date", "source_file_id")
    ordered.write.mode("errorifexists").partitionBy("layer", "ingestion_date").parquet(path)


def clear_partition(spark: SparkSession, df_schema, partition_path: str) -> None:
    """Replace one partition folder's rows with none (a day whose last rows went away)."""
    spark.createDataFrame([], df_schema).write.mode("overwrite").parquet(partition_path)


def new_version_path(base: str, version: int) -> str:
    """A fresh folder for one attempt at publishing `version` under `base`."""
    return f"{base}/{version:010d}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, path: str) -> None:
    """Write `df` to a folder no one else writes (fails if it already exists)."""
    df.write.mode("errorifexists").parquet(path)


def append_log(
    spark: SparkSession,
    root: str,
    version: int,
    manifest_path: str,
    summary_path: str | None,
    baseline_path: str,
    last_day: dt.date | None,
    files: int,
    published_at: dt.datetime,
    summary_buckets: int | None = None,
    merged_path: str | None = None,
) -> None:
    """Publish `version`: one small file appended to the log is the commit point."""
    row = [
        (version, published_at, manifest_path, summary_path, baseline_path, last_day, files, summary_buckets, merged_path)
    ]
    spark.createDataFrame(row, LOG).coalesce(1).write.mode("append").parquet(LakePaths(root).log)


def write_bucketed_summary(df: DataFrame, path: str, buckets: int) -> None:
    """Write a summary folder bucketed and sorted by customer_id.

    A later merge on customer_id then reads each bucket in place and shuffles
    only the delta into matching buckets.
    """
    from spendlake.sources.lake import summary_table_name

    (
        df.write.format("parquet")
        .bucketBy(int(buckets), "customer_id")
        .sortBy("customer_id")
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(summary_table_name(path))
    )
