"""Readers for the lake's layers and its publication log.

Layout under a lake root:

    baseline/<id>/                 prior summary the drops are merged into
    rows/load_id=/layer=/ingestion_date=/  one row per line read, sorted by source file:
        layer=silver               purchases
        layer=quarantine           rejected lines with their reason
        layer=other_currency       valid lines that are not loaded, without their values
    outcomes/load_id=/             per-version counts by outcome
    gold/year=/month=/day=/        day rollups
    manifest/<version>-<id>/       current version of every loaded key, and withdrawn keys
    merged/<version>-<id>/         every staging row merged into the summary so far
    summary/<version>-<id>/        the lifetime summary
    log/                           one row per published version (the commit point)

Every load writes its rows and outcomes to partitions of its own, so
their number follows the days a load touches and not the objects it takes in.
Readers see only the versions named by the published manifest, each as written by
the load named there. The join on that partition column lets dynamic partition
pruning skip the loads of which nothing is current.
"""

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spendlake.schemas import GOLD, SILVER, SUMMARY, SUMMARY_STORED

MANIFEST = StructType(
    [
        StructField("object_key", StringType()),
        StructField("file_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("ingestion_date", DateType()),
        # True for a key taken back out: no version stored up to event_time is loaded.
        StructField("withdrawn", BooleanType()),
        # The load that wrote this version's rows.
        StructField("load_id", StringType()),
    ]
)

LOG = StructType(
    [
        StructField("version", LongType()),
        StructField("published_at", TimestampType()),
        StructField("manifest_path", StringType()),
        StructField("summary_path", StringType()),
        StructField("baseline_path", StringType()),
        StructField("last_day", DateType()),
        StructField("files", LongType()),
        StructField("summary_buckets", IntegerType()),
        StructField("merged_path", StringType()),
    ]
)

SILVER_STORED = StructType(
    [StructField("line_no", IntegerType())]
    + [f for f in SILVER.fields if f.name != "ingestion_date"]
    + [StructField("ingestion_date", DateType()), StructField("source_file_id", LongType())]
)

QUARANTINE_STORED = StructType(
    [
        StructField("line_no", IntegerType()),
        StructField("object_key", StringType()),
        StructField("line", StringType()),
        StructField("reject_reason", StringType()),
        StructField("ingestion_date", DateType()),
        StructField("source_file_id", LongType()),
    ]
)

OUTCOMES_STORED = StructType(
    [
        StructField("ingestion_date", DateType()),
        StructField("outcome", StringType()),
        StructField("row_count", LongType()),
        StructField("source_file_id", LongType()),
    ]
)

# What a load writes for every line it reads, whatever its layer.
ROWS_STORED = StructType(
    [f for f in SILVER_STORED.fields if f.name not in ("ingestion_date", "source_file_id")]
    + [f for f in QUARANTINE_STORED.fields if f.name != "line_no"]
)

SILVER_LAYER = "silver"
QUARANTINE_LAYER = "quarantine"
OTHER_CURRENCY_LAYER = "other_currency"

_LOAD_ID = StructField("load_id", StringType())
_LAYER = StructField("layer", StringType())


@dataclass(frozen=True)
class LakePaths:
    root: str

    def __post_init__(self):
        object.__setattr__(self, "root", self.root.rstrip("/"))

    @property
    def baseline(self) -> str:
        return f"{self.root}/baseline"

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"


def read_if_present(spark: SparkSession, schema: StructType | str, path: str, table: str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was written there yet.

    With `table`, `path` names some partitions of the table in that folder."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", table) if table else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str) -> Row | None:
    """The newest published version's log row, or None for an empty lake."""
    log = read_if_present(spark, LOG, LakePaths(root).log)
    if log is None:
        return None
    rows = log.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def published_version(spark: SparkSession, root: str, version: int) -> Row:
    """The log row of one published version."""
    log = read_if_present(spark, LOG, LakePaths(root).log)
    rows = log.where(F.col("version") == version).collect() if log is not None else []
    if not rows:
        raise ValueError(f"version {version} was never published under {root}")
    return rows[0]


def read_manifest(spark: SparkSession, root: str, version: Row | None = None) -> DataFrame:
    """Current version of every loaded key, as of `version` (default: the latest)."""
    version = version if version is not None else latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(version.manifest_path)


def summary_table_name(path: str) -> str:
    """Catalog name under which a bucketed summary folder is registered."""
    return "spendlake_summary_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def bucketed_summary(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """A summary folder written bucketed by customer_id, read with its bucketing,
    so joins on customer_id shuffle only the other side. Falls back to a plain
    read when the folder cannot be registered as a bucketed table."""
    name = summary_table_name(path)
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUMMARY_STORED.fields)
    location = path.replace("'", "\\'")
    try:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"CLUSTERED BY (customer_id) SORTED BY (customer_id) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(name)
    except AnalysisException:
        return spark.read.schema(SUMMARY_STORED).parquet(path)


def read_summary(spark: SparkSession, root: str, version: Row | None = None) -> DataFrame:
    """The published lifetime summary (default: the latest version)."""
    return read_stored_summary(spark, root, version).select(*SUMMARY.fieldNames())


def read_stored_summary(spark: SparkSession, root: str, version: Row | None = None) -> DataFrame:
    """The published summary as the next merge reads it."""
    version = version if version is not None else latest_version(spark, root)
    if version is None or version.summary_path is None:
        raise ValueError(f"no summary has been published under {root}")
    if version.summary_buckets:
        return bucketed_summary(spark, version.summary_path, version.summary_buckets)
    return spark.read.schema(SUMMARY_STORED).parquet(version.summary_path)


def _stored(spark: SparkSession, schema: StructType, path: str, table: str | None = None) -> DataFrame:
    """A layer's rows as every load wrote them, with load_id."""
    schema = StructType([*schema.fields, _LOAD_ID])
    stored = read_if_present(spark, schema, path, table)
    return stored if stored is not None else spark.createDataFrame([], schema)


def _layer(spark: SparkSession, schema: StructType, root: str, layer: str) -> DataFrame:
    """One layer of the rows that loads wrote, with load_id. Only its own folders are listed."""
    rows = LakePaths(root).rows
    return _stored(spark, StructType([*schema.fields, _LAYER]), f"{rows}/*/layer={layer}", rows).drop("layer")


def _current(df: DataFrame, manifest: DataFrame, days=None) -> DataFrame:
    """Rows of the manifest's versions. With `days`, the manifest is cut to those
    days too: a selective filter on the join's other side is what lets dynamic
    partition pruning skip other loads' partitions at the scan."""
    current = _on_days(manifest, days).where("withdrawn IS NOT TRUE")
    current = current.select("load_id", F.col("file_id").alias("source_file_id"))
    return df.join(current, ["load_id", "source_file_id"], "left_semi").drop("load_id")


def _on_days(df: DataFrame, days) -> DataFrame:
    if days is None:
        return df
    return df.where(F.col("ingestion_date").isin(list(days)))


def read_silver(
    spark: SparkSession, root: str, manifest: DataFrame | None = None, days=None
) -> DataFrame:
    """Silver rows of the current versions, optionally only for some ingestion days.

    Columns: the eleven silver columns plus source_file_id and line_no.
    """
    manifest = manifest if manifest is not None else read_manifest(spark, root)
    stored = _layer(spark, SILVER_STORED, root, SILVER_LAYER)
    return _current(_on_days(stored, days), manifest, days)


def read_quarantine(
    spark: SparkSession, root: str, manifest: DataFrame | None = None, days=None
) -> DataFrame:
    """Rejected lines of the current versions, with key, raw text and reason."""
    manifest = manifest if manifest is not None else read_manifest(spark, root)
    stored = _layer(spark, QUARANTINE_STORED, root, QUARANTINE_LAYER)
    return _current(_on_days(stored, days), manifest, days)


def read_outcomes(spark: SparkSession, root: str, manifest: DataFrame | None = None) -> DataFrame:
    """Per-version row counts by outcome, for the current versions."""
    manifest = manifest if manifest is not None else read_manifest(spark, root)
    return _current(_stored(spark, OUTCOMES_STORED, LakePaths(root).outcomes), manifest)


def read_gold(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Gold rows, with `ingestion_date` rebuilt from the partition columns.

    A day filter becomes a partition filter on year, month and day.
    """
    stored = read_if_present(spark, GOLD, LakePaths(root).gold)
    if stored is None:
        stored = spark.createDataFrame([], GOLD)
    day = F.make_date("year", "month", "day")
    if days is not None:
        stored = stored.where(day.isin(list(days)))
    return stored.withColumn("ingestion_date", day)
