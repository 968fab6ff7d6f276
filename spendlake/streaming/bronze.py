"""Incremental ingest of CSV drops straight from the bronze folder.

Each micro-batch holds the rows of newly landed files and is one load into the
lake: silver, quarantine, gold and the summary, in the same layout as any other
load. A retried batch finds its files loaded and adds nothing twice. Files whose
path names no real day are not loaded; the load's report lists them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.plans.load import load
from spendlake.sources.bronze import file_notices, stream_bronze_csv


@dataclass
class BronzeBatchLoader:
    """The `foreachBatch` function loading one batch of bronze rows into the lake."""

    bronze_root: str
    root: str
    snapshot: DataFrame | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_id", "file_path", "event_time").distinct()
        load(batch.sparkSession, self.root, file_notices(files, self.bronze_root), batch, self.snapshot, parsed=True)


def start_bronze_stream(
    spark: SparkSession,
    bronze_root: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    snapshot: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the CSV files landing under `bronze_root` into the lake at `root`."""
    stream = stream_bronze_csv(spark, bronze_root, files_per_batch)
    writer = stream.writeStream.foreachBatch(BronzeBatchLoader(bronze_root, root, snapshot)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
