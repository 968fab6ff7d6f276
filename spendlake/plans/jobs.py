"""End-to-end jobs over the landing tables, each run against its own lake.

Every job here writes real outputs -- silver, quarantine, gold, staging, a
published summary, a catalog table -- into a fresh folder under the session's
shared workspace (`spark.checkpoint.dir`) and returns what it reads back.
"""

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.merge import WIDE_MONEY, merge_stored
from spendlake.operators.rollup import fold_staging, staged_totals, summarize_customers
from spendlake.operators.versions import current_loadable
from spendlake.plans.derived import LANDING_SQL, versions
from spendlake.plans.files import USD_OUTCOME
from spendlake.plans.load import (
    load,
    load_folder,
    merged_staging,
    summary_buckets_for,
    unmerged,
    withdraw,
    write_summary,
)
from spendlake.runtime import new_run_folder, run_time
from spendlake.schemas import GOLD, GOLD_COLUMNS, SILVER_COLUMNS, STAGING, SUMMARY, SUMMARY_COLUMNS
from spendlake.sinks.jdbc import write_table
from spendlake.sinks.lake import (
    append_log,
    new_version_path,
    write_once,
    write_parquet_partitioned,
)
from spendlake.sources.lake import (
    MANIFEST,
    LakePaths,
    latest_version,
    published_version,
    read_gold,
    read_manifest,
    read_outcomes,
    read_quarantine,
    read_silver,
    read_stored_summary,
    read_summary,
)
from spendlake.sources.tables import read_lines, read_notices, read_snapshot, read_staging


# Where jobs that load in two runs part the drops, by the time they were stored.
FIRST_RUN_UNTIL = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _loaded_lake(spark: SparkSession, folder: str, label: str, through: str = "summary") -> str:
    root = new_run_folder(spark, label)
    load_folder(spark, folder, root, preview_rows=5, through=through)
    return root


def load_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every current CSV drop as silver rows: validated, USD only, in AUD, named, dated."""
    root = _loaded_lake(spark, folder, "silver", "silver")
    return read_silver(spark, root).select(*SILVER_COLUMNS)


def build_gold_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gold day slices per customer identity, written by year, month and day."""
    root = _loaded_lake(spark, folder, "gold", "gold")
    return read_gold(spark, root).select(*GOLD_COLUMNS)


def load_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """All landed drops taken to a published lifetime summary in one replay-safe load."""
    root = _loaded_lake(spark, folder, "summary")
    return read_summary(spark, root)


def rejected_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: rejected lines of current drops with raw text, key, day and reason."""
    root = _loaded_lake(spark, folder, "quarantine", "silver")
    return read_quarantine(spark, root).select(
        F.col("source_file_id").alias("file_id"),
        "line_no",
        "object_key",
        "ingestion_date",
        "line",
        "reject_reason",
    )


def rebuild_gold_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Recompute day `day`'s gold slice from its silver partitions and replace it.

    Only that day's silver is read and only its gold partition is written; an
    empty day's slice is replaced by an empty one. Returns the day's gold rows.
    """
    silver = read_silver(spark, root, days=[day])
    paths = LakePaths(root)
    if silver.limit(1).count() == 0:
        stored = type(GOLD)([f for f in GOLD.fields if f.name not in ("year", "month", "day")])
        spark.createDataFrame([], stored).write.mode("overwrite").parquet(
            f"{paths.gold}/year={day.year}/month={day.month}/day={day.day}"
        )
    else:
        gold = summarize_customers(silver).select(*GOLD_COLUMNS)
        write_parquet_partitioned(gold, paths.gold, ("year", "month", "day"))
    return read_gold(spark, root, [day]).select(*GOLD_COLUMNS)


def latest_drop_day(spark: SparkSession, folder: str) -> dt.date | None:
    """Ingestion day of the most recently arrived current drop: the day a new
    arrival would make stale."""
    row = (
        current_loadable(versions(spark, folder))
        .orderBy(F.col("event_time").desc(), F.col("file_id").desc())
        .select("ingestion_date")
        .first()
    )
    return row.ingestion_date if row else None


def rebuild_latest_gold_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, then rebuild the gold slice of the latest-arriving drop's day."""
    root = _loaded_lake(spark, folder, "gold-day", "gold")
    day = latest_drop_day(spark, folder)
    if day is None:
        return spark.createDataFrame([], GOLD)
    return rebuild_gold_day(spark, root, day)


def register_gold(spark: SparkSession, root: str, name: str) -> str:
    """Expose the gold folder as a catalog table partitioned by year, month, day.

    Partitions already on disk are discovered, so every day written so far is
    visible to SQL. Returns the table name.
    """
    gold_path = LakePaths(root).gold
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD.fields)
    location = gold_path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY (year, month, day) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return name


# Spend, customers and gold rows per ingestion year and month, over the catalog table.
GOLD_MONTHLY_SPEND_QUERY = """
SELECT year, month,
       sum(total_spent_aud) AS total_spent_aud,
       count(DISTINCT customer_id) AS customers,
       count(*) AS gold_rows
FROM {table}
GROUP BY year, month
"""


def gold_monthly_spend_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Gold registered as a partitioned catalog table, answered with Spark SQL."""
    root = _loaded_lake(spark, folder, "gold-sql", "gold")
    name = "gold_" + re.sub(r"[^0-9a-z]", "_", uuid.uuid4().hex[:12])
    register_gold(spark, root, name)
    return spark.sql(GOLD_MONTHLY_SPEND_QUERY.format(table=name))


def to_staging(gold: DataFrame, at=None) -> DataFrame:
    """Conform gold rows to the staging table: money rounded half up to cents, a
    single load time for the run."""
    stamp = F.lit(at or run_time()).cast("timestamp")
    return staged_totals(gold).select(
        "customer_id",
        "full_name",
        "email",
        "total_spent_aud",
        "first_purchase_date",
        "last_purchase_date",
        stamp.alias("load_date"),
    )


def stage_gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every gold row conformed to staging and loaded into the staging table.

    The staging table here is a Parquet table in the lake, replaced on each
    load (the truncate of a database table); `sinks.jdbc.write_table` loads the
    same rows into a relational table when a database is available.
    """
    root = _loaded_lake(spark, folder, "staging", "gold")
    staged = to_staging(read_gold(spark, root))
    path = LakePaths(root).staging
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*STAGING.fieldNames())


def stage_gold_day(
    spark: SparkSession, root: str, day: dt.date, url: str, table: str, mode: str = "overwrite", properties: dict | None = None
) -> None:
    """Load day `day`'s gold rows into a database's staging table, emptied first unless `mode` is "append"."""
    write_table(to_staging(read_gold(spark, root, [day])), url, table, mode, properties=properties)


def merge_staging(
    spark: SparkSession,
    root: str,
    staging: DataFrame,
    snapshot: DataFrame | None = None,
    at=None,
) -> int:
    """Merge keyless staging rows into the lake's summary and publish a new version.

    Rows with a NULL customer_id are left out and reported; rows of the merged
    summary that break the table's constraints are reported before publishing.
    A total that the money column cannot hold is reported the same way, and then
    nothing is published. The rows are kept beside gold, for customers that later
    loads rebuild; a name from staging gives way to one from a drop, whichever came
    first. Returns the published version.
    """
    at = at or run_time()
    paths = LakePaths(root)
    prev = latest_version(spark, root)
    report = f"{paths.reports}/{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    version = (prev.version + 1) if prev is not None else 1
    if prev is None:
        baseline_path = new_version_path(paths.baseline, 0)
        base = snapshot if snapshot is not None else spark.createDataFrame([], SUMMARY)
        write_once(base.select(*SUMMARY_COLUMNS), baseline_path)
        target = unmerged(spark.read.schema(SUMMARY).parquet(baseline_path))
        manifest_path = new_version_path(paths.manifest, 1)
        write_once(spark.createDataFrame([], MANIFEST), manifest_path)
    else:
        baseline_path = prev.baseline_path
        target = read_stored_summary(spark, root, prev)
        manifest_path = prev.manifest_path
    staging.where(F.col("customer_id").isNull()).write.mode("errorifexists").parquet(
        f"{report}/null_keys"
    )
    new_path, merged_path = f"{report}/staging", new_version_path(paths.merged, version)
    write_once(staging.where(F.col("customer_id").isNotNull()).select(*STAGING.fieldNames()), new_path)
    new = spark.read.schema(STAGING).parquet(new_path)
    write_once(merged_staging(spark, prev).unionByName(new), merged_path)
    delta = fold_staging(new, WIDE_MONEY).drop("staged_rows")
    if prev is not None and prev.merged_path is not None:
        # Names come from the least of all staging rows, whichever merge brought it.
        every = spark.read.schema(STAGING).parquet(merged_path).join(delta.select("customer_id"), "customer_id", "left_semi")
        names = fold_staging(every, WIDE_MONEY).select("customer_id", "full_name", "email")
        delta = delta.drop("full_name", "email").join(names, "customer_id")
    buckets = summary_buckets_for(target.count())
    summary_path = write_summary(spark, paths, version, merge_stored(target, delta, at, staging=True), buckets, report)
    last_day = prev.last_day if prev is not None else None
    append_log(spark, root, version, manifest_path, summary_path, baseline_path, last_day, 0, at, buckets, merged_path)
    return version


def append_gold_day(spark: SparkSession, root: str, day: dt.date, mode: str = "append", at=None) -> DataFrame:
    """Add day `day`'s gold rows to the lake's staging table, or with mode "overwrite" replace its rows.

    Each day has a folder of its own in the table, which a repeated run writes
    again, so rows are added once however often the run is repeated. Returns the table.
    """
    path = LakePaths(root).staging
    rows = to_staging(read_gold(spark, root, [day]), at).withColumn("customer_id", F.col("customer_id").cast("bigint"))
    rows = rows.withColumn("batch", F.lit(f"gold-{day.isoformat()}"))
    write = rows.write.mode("overwrite").partitionBy("batch")
    write.option("partitionOverwriteMode", "static" if mode == "overwrite" else "dynamic").parquet(path)
    return read_staged(spark, root)


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """The rows waiting in the lake's staging table."""
    return spark.read.schema(STAGING).parquet(LakePaths(root).staging).select(*STAGING.fieldNames())


def stage_latest_gold_day(spark: SparkSession, folder: str) -> DataFrame:
    """The latest gold day added to the rows already waiting in the staging table."""
    root = _loaded_lake(spark, folder, "staged-day", "gold")
    waiting = read_staging(spark, folder).withColumn("batch", F.lit("waiting"))
    waiting.write.partitionBy("batch").parquet(LakePaths(root).staging)
    day = read_gold(spark, root).agg(F.max("ingestion_date")).first()[0]
    return append_gold_day(spark, root, day) if day is not None else read_staged(spark, root)


def _load_notices(spark: SparkSession, folder: str, root: str, condition) -> int:
    """Load the notices that meet a condition; returns the published version."""
    notices = read_notices(spark, folder).where(condition)
    return load(spark, root, notices, read_lines(spark, folder), read_snapshot(spark, folder)).version


def load_files_around_staging_merge(spark: SparkSession, folder: str, until: dt.datetime = FIRST_RUN_UNTIL) -> DataFrame:
    """Load the drops stored before `until`, merge the staging rows, then load the other drops."""
    root, early = new_run_folder(spark, "around-merge"), F.col("event_time") < F.lit(until)
    _load_notices(spark, folder, root, early)
    merge_staging(spark, root, read_staging(spark, folder))
    _load_notices(spark, folder, root, ~early)
    return read_summary(spark, root)


def compare_versions(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """Customers whose summary row differs between two published versions, with both rows.

    Versions are stored in buckets by customer, so the join moves neither of them.
    """
    values = [c for c in SUMMARY_COLUMNS if c not in ("customer_id", "updated_at")]
    old, new = (
        read_summary(spark, root, published_version(spark, root, v)).select("customer_id", F.struct(*values).alias(side))
        for v, side in ((before, "before"), (after, "after"))
    )
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed").otherwise("updated")
    both = old.join(new, "customer_id", "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("before", "after") for c in values]
    return both.select("customer_id", change.alias("change"), *columns)


def summary_version_diff(spark: SparkSession, folder: str, until: dt.datetime = FIRST_RUN_UNTIL) -> DataFrame:
    """What loading the drops stored from `until` on changed in the summary of those before."""
    root, early = new_run_folder(spark, "version-diff"), F.col("event_time") < F.lit(until)
    before, after = (_load_notices(spark, folder, root, c) for c in (early, ~early))
    return compare_versions(spark, root, before, after)


def largest_drop(spark: SparkSession, root: str) -> str | None:
    """The object key with the most silver rows; of several, the least."""
    counts = read_outcomes(spark, root).where(F.col("outcome") == USD_OUTCOME).withColumnRenamed("source_file_id", "file_id")
    row = read_manifest(spark, root).join(counts.select("file_id", "row_count"), "file_id").orderBy(F.desc("row_count"), "object_key").first()
    return row.object_key if row else None


def withdraw_bad_drop(spark: SparkSession, folder: str, object_key: str | None = None) -> DataFrame:
    """The summary after everything was loaded and one drop, by default the largest, taken back out."""
    root = _loaded_lake(spark, folder, "withdrawn")
    object_key = object_key or largest_drop(spark, root)
    if object_key is not None:
        withdraw(spark, root, [object_key])
    return read_summary(spark, root)


def merge_staging_into_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The prior summary with staged day rollups merged in, published as a version."""
    root = new_run_folder(spark, "merge")
    merge_staging(spark, root, read_staging(spark, folder), read_snapshot(spark, folder))
    return read_summary(spark, root)


# Reference SQL (DuckDB) for the lake jobs' outputs, over views named after the
# landing tables; the tests compare what each job reads back with it.
LOAD_BRONZE_TO_SILVER_SQL = LANDING_SQL + """
SELECT customer_id, first_name, last_name, email, purchase_id, purchase_date, amount, currency,
       amount_aud, full_name, ingestion_date
FROM silver
"""

BUILD_GOLD_DAYS_SQL = LANDING_SQL + """
SELECT customer_id, full_name, email, total_spent_aud, first_purchase_date, last_purchase_date,
       year, month, day
FROM gold
"""

LOAD_LANDED_FILES_SQL = LANDING_SQL + """
SELECT * FROM loaded
"""

REJECTED_PURCHASE_ROWS_SQL = LANDING_SQL + """
SELECT file_id, line_no, object_key, ingestion_date, line, reject_reason
FROM current_rows WHERE reject_reason IS NOT NULL
"""

GOLD_MONTHLY_SPEND_SQL = LANDING_SQL + """
SELECT year, month, sum(total_spent_aud) AS total_spent_aud, count(DISTINCT customer_id) AS customers,
       count(*) AS gold_rows
FROM gold GROUP BY year, month
"""

STAGE_GOLD_ROWS_SQL = LANDING_SQL + """
SELECT customer_id, full_name, email, CAST(round(total_spent_aud, 2) AS DECIMAL(18, 2)) AS total_spent_aud,
       first_purchase_date, last_purchase_date
FROM gold
"""

REBUILD_LATEST_GOLD_DAY_SQL = LANDING_SQL + """
SELECT customer_id, full_name, email, total_spent_aud, first_purchase_date, last_purchase_date,
       year, month, day
FROM gold
WHERE ingestion_date = (SELECT ingestion_date FROM versions WHERE status = 'current'
                        ORDER BY event_time DESC, file_id DESC LIMIT 1)
"""
