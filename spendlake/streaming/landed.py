"""Structured Streaming over object-created notices.

Notices are read as a file stream (each new notice file is one unit of
arrival) and every micro-batch runs the replay-safe lake load through
`foreachBatch`: the state lives in the lake's tables, not in the stream, so a
batch that is retried after a failure rewrites the same partitions and counts
nothing twice, and results do not depend on how notices are grouped into
batches. There is deliberately no watermark: a late notice for an early day is
applied like any other, by recomputing that day.

After each batch the per-day tables (USD spend and row outcomes) are recomputed
for exactly the days the batch touched, from the current versions only, so a
superseded version's rows are withdrawn and distinct customer counts stay exact.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.operators.versions import file_versions
from spendlake.plans.files import USD_OUTCOME
from spendlake.plans.load import load
from spendlake.plans.spend import daily_spend
from spendlake.schemas import LANDED_FILES, SILVER_COLUMNS
from spendlake.sinks.lake import write_parquet_partitioned
from spendlake.sources.lake import LakePaths, read_outcomes, read_silver, read_summary
from spendlake.sources.tables import read_lines, read_snapshot

DAILY_SPEND_TABLE = "daily_spend"
REJECT_COUNTS_TABLE = "reject_counts"

_DAILY_STORED = "purchases bigint, customers bigint, refunds bigint, total_spent_aud decimal(38,6)"
_COUNTS_STORED = "outcome string, row_count bigint"


def read_notice_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Notices arriving as Parquet files under `path`, oldest file first."""
    reader = spark.readStream.schema(LANDED_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _replace_days(spark: SparkSession, df: DataFrame, path: str, missing, empty_schema: str) -> None:
    """Replace the days of `df`'s rows in a per-day table; the `missing` days, which
    have none, get an empty partition."""
    write_parquet_partitioned(df, path, ("ingestion_date",), rebalance=True)
    for d in sorted(missing):
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(
            f"{path}/ingestion_date={d.isoformat()}"
        )


def refresh_day_tables(spark: SparkSession, root: str, days) -> None:
    """Recompute daily USD spend and outcome counts for `days` from current versions.

    The stored outcomes tell which days have rows at all, so each table is computed once
    and written as it is, without a cache. The two are written side by side, as both are small.
    """
    if not days:
        return
    paths = LakePaths(root)
    outcomes = read_outcomes(spark, root).where(F.col("ingestion_date").isin(list(days)))
    counts = outcomes.groupBy("ingestion_date", "outcome").agg(F.sum("row_count").cast("bigint").alias("row_count"))
    usd = F.max(F.col("outcome") == USD_OUTCOME).alias("usd")
    found = {r.ingestion_date: r.usd for r in outcomes.groupBy("ingestion_date").agg(usd).collect()}
    spend = daily_spend(read_silver(spark, root, days=days))
    tables = (
        (spend, DAILY_SPEND_TABLE, [d for d in days if not found.get(d)], _DAILY_STORED),
        (counts, REJECT_COUNTS_TABLE, [d for d in days if d not in found], _COUNTS_STORED),
    )
    with ThreadPoolExecutor(len(tables)) as pool:
        written = [pool.submit(_replace_days, spark, df, f"{paths.root}/{name}", missing, kind) for df, name, missing, kind in tables]
    for table in written:
        table.result()


@dataclass
class BatchLoader:
    """The `foreachBatch` function: load one batch of notices into the lake."""

    root: str
    lines: DataFrame
    snapshot: DataFrame | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = load(spark, self.root, batch, self.lines, self.snapshot)
        # A retried batch may find its load already published; the days its own
        # notices name are refreshed anyway, so the day tables always catch up.
        named = file_versions(batch).where(F.col("loadable")).select("ingestion_date").distinct()
        days = set(report.days) | {r.ingestion_date for r in named.collect()}
        refresh_day_tables(spark, self.root, sorted(days))


def start_landed_stream(
    notices: DataFrame,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    snapshot: DataFrame | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the lake at `root` current as notices arrive.

    Progress (which notice files were processed) is kept in `checkpoint`; a
    restarted query resumes after the last committed batch.
    """
    writer = notices.writeStream.foreachBatch(BatchLoader(root, lines, snapshot)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession, notice_path: str, folder: str, root: str, checkpoint: str,
    files_per_batch: int | None = 1,
) -> None:
    """Process every notice file now under `notice_path`, then stop.

    `folder` holds the objects' lines and the prior summary.
    """
    query = start_landed_stream(
        read_notice_stream(spark, notice_path, files_per_batch),
        read_lines(spark, folder),
        root,
        checkpoint,
        read_snapshot(spark, folder),
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streamed_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as the stream has published it."""
    return read_silver(spark, root).select(*SILVER_COLUMNS)


def streamed_summary(spark: SparkSession, root: str) -> DataFrame:
    """The running lifetime summary as of the last completed batch."""
    return read_summary(spark, root)


def streamed_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per-day USD spend kept current by the stream."""
    return spark.read.schema(
        "ingestion_date date, " + _DAILY_STORED
    ).parquet(f"{LakePaths(root).root}/{DAILY_SPEND_TABLE}").select(
        "ingestion_date", "purchases", "customers", "refunds", "total_spent_aud"
    )


def streamed_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-day outcome counts kept current by the stream."""
    return spark.read.schema("ingestion_date date, " + _COUNTS_STORED).parquet(
        f"{LakePaths(root).root}/{REJECT_COUNTS_TABLE}"
    ).select("ingestion_date", "outcome", "row_count")
