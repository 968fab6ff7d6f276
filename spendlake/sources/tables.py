"""Readers for the landing tables: notices, object lines, prior summary, staging.

Each table is one Parquet dataset `<folder>/<name>.parquet`, read with its fixed
schema so that column pruning and filter pushdown reach the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.runtime import spark_context
from spendlake.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landing table `name` from `folder` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Object-created notices (`landed_files`), one row per notice delivered."""
    return read_table(spark, folder, "landed_files")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every delivered object version (`purchase_lines`)."""
    return read_table(spark, folder, "purchase_lines")


# Lines per contiguous run when a small line table is spread over the cores.
SPREAD_RUN_LINES = 8192


def spread_after(df: DataFrame, scan: DataFrame, file_col: str = "file_id", line_col: str = "line_no") -> DataFrame:
    """Spread `df` over the session's cores when the plain table `scan` it was
    built from is read in fewer partitions than that.

    A large table arrives as many files and row groups and needs nothing; a
    table stored as one row group would otherwise be processed by one task.
    Rows are hashed on (object, run of SPREAD_RUN_LINES lines), so each task
    holds whole runs of an object (few output files per partitioned write) and
    an oversized object is still cut into many runs. Checking the plain scan
    plans no shuffle and runs no job.
    """
    sc = spark_context(df.sparkSession)
    if sc is None:
        return df
    cores = sc.defaultParallelism
    if scan.rdd.getNumPartitions() >= cores:
        return df
    run = F.floor(F.col(line_col) / SPREAD_RUN_LINES)
    return df.repartition(cores, F.col(file_col), run)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The lifetime summary as it stood before the current drops."""
    return read_table(spark, folder, "summary_snapshot")


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Day rollups loaded into staging and not yet merged; keyless."""
    return read_table(spark, folder, "staging_rows")
