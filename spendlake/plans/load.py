"""The replay-safe load: landed drops to silver, gold and a published summary.

One load takes the notices it is given (all of them, one file, one day, or a
streaming batch), finds the versions that are newer than what the lake has
loaded for their key, and:

1. writes their silver rows, quarantined rejects and per-version outcome counts
   by ingestion day and source file, under an id of its own that the manifest
   names, so neither a rerun nor a newer version touches rows already written;
2. recomputes gold for every ingestion day those versions belong to, from the
   current versions' silver only, replacing exactly those day partitions;
3. builds the summary -- the additive upsert of the new days' fold into the
   previous summary when they are all later than anything loaded and replace
   nothing; otherwise a rebuild, from the prior baseline and their gold rows,
   of just the customers the rewritten days touch, the rest carried over --
   checks its constraints, and writes it to a fresh folder;
4. appends one row to the publication log, which makes the new manifest and
   summary visible together.

A failure before step 4 leaves the published state untouched, and the next
load redoes the same work; nothing is added twice because every total is
recomputed from the current versions rather than accumulated per notice.
Before gold is touched, an attempt journals the days it will rewrite and the
customers on them under the version it is building; a later attempt at the
same version recomputes those days and customers too, even if its own scope is
narrower, so a half-finished attempt never leaves gold or the summary out of
step with the published manifest.

The summary has three sources, each kept apart so that any of them can change
later: the prior summary it started from, gold, and the staging rows merged into
it. A customer's name comes from the first of these that knows it.

`withdraw` takes object keys back out by the same steps. Money that the tables
cannot hold is reported by customer, and nothing is published.
"""

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendlake.functions.keys import DEFAULT_BRONZE_PREFIX
from spendlake.operators.merge import WIDE_MONEY, merge_stored, restamp
from spendlake.operators.parse import parse_lines
from spendlake.operators.quality import check_summary, unfit_customers
from spendlake.operators.rollup import fold_gold, fold_staging, summarize_customers
from spendlake.operators.transforms import DEFAULT_CURRENCY, convert_to_aud, create_full_name, show_sample_data
from spendlake.operators.validate import with_reject_reason
from spendlake.operators.versions import current_loadable, file_versions
from spendlake.plans.files import OTHER_CURRENCY_OUTCOME, USD_OUTCOME
from spendlake.runtime import run_time
from spendlake.schemas import (
    GOLD,
    GOLD_COLUMNS,
    NAMED_BY_STAGING,
    SILVER_COLUMNS,
    STAGING,
    SUMMARY,
    SUMMARY_COLUMNS,
    SUMMARY_STORED,
    UNFIT,
)
from spendlake.sinks.lake import (
    append_log,
    clear_partition,
    new_version_path,
    write_bucketed_summary,
    write_by_layer_and_day,
    write_once,
    write_parquet_partitioned,
)
from spendlake.sources.bronze import file_notices, list_bronze_files, read_bronze_csv
from spendlake.sources.lake import (
    MANIFEST,
    OTHER_CURRENCY_LAYER,
    OUTCOMES_STORED,
    QUARANTINE_LAYER,
    ROWS_STORED,
    SILVER_LAYER,
    LakePaths,
    latest_version,
    read_gold,
    read_if_present,
    read_manifest,
    read_outcomes,
    read_silver,
    read_stored_summary,
)
from spendlake.sources.tables import read_lines, read_notices, read_snapshot

# The published summary has at least so many buckets, and one for so many customers
# (a few hundred MB).
LEAST_SUMMARY_BUCKETS = 16
CUSTOMERS_PER_BUCKET = 4_000_000

# A day's lines are worked on and stored together up to so many objects, and up to so
# many lines of one object; beyond that they are spread over several tasks and files.
OBJECTS_TOGETHER = 128
LINES_TOGETHER = 16_384

# A scan is given at most so many ranges of what its lines are ordered by.
MOST_RANGES = 64

# Gold's stored columns below the year/month/day partition folders.
_GOLD_STORED = type(GOLD)([f for f in GOLD.fields if f.name not in ("year", "month", "day")])


@dataclass
class LoadReport:
    """What one load did. `version` is the published version (None: nothing new).

    `skipped(spark)` lists the versions not loaded for a bad path or suffix.
    """

    root: str
    version: int | None
    files_loaded: int
    days: list = field(default_factory=list)
    incremental: bool = False
    report_path: str = ""
    preview: list = field(default_factory=list)

    @property
    def versions_path(self) -> str:
        """Every notified version in the load's scope, with its status."""
        return f"{self.report_path}/versions"

    @property
    def violations_path(self) -> str:
        return f"{self.report_path}/violations"

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Versions in scope that were not loaded: not a CSV, or no real day in the path."""
        return (
            spark.read.parquet(self.versions_path)
            .where(~F.col("loadable"))
            .select("file_id", "object_key", "raw_key", "event_time", "status")
        )


def _pending_versions(versions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current loadable versions newer than the manifest's version of their key."""
    known = manifest.select(
        "object_key",
        F.col("file_id").alias("m_file_id"),
        F.col("event_time").alias("m_event_time"),
    )
    newer = F.struct("event_time", "file_id") > F.struct("m_event_time", "m_file_id")
    return (
        current_loadable(versions)
        .join(known, "object_key", "left")
        .where(F.col("m_event_time").isNull() | newer)
        .select(
            "object_key",
            "file_id",
            "event_time",
            "ingestion_date",
            F.col("m_event_time").isNotNull().alias("replaces"),
        )
    )


class UnfitMoney(ValueError):
    """Amounts or totals that the tables' money columns cannot hold."""


def _check_money(rows: DataFrame, report_path: str) -> None:
    """Stop before publishing if there are any rows; their customers go to the report."""
    if not rows.isEmpty():
        unfit_customers(rows).write.mode("errorifexists").parquet(f"{report_path}/violations")
        raise UnfitMoney(f"totals do not fit the summary, nothing was published: see {report_path}/violations")


def summary_buckets_for(customers: int) -> int:
    """A power of two, so that versions with different numbers of buckets still join in place."""
    return max(LEAST_SUMMARY_BUCKETS, 1 << (customers // CUSTOMERS_PER_BUCKET).bit_length())


def write_summary(spark: SparkSession, paths: LakePaths, version: int, summary: DataFrame, buckets: int, report_path: str) -> str:
    """Write the summary of `version` to a fresh folder, once its money and constraints are checked."""
    total = F.col("total_spent_aud").try_cast("decimal(18,2)")
    fitted = summary.withColumn(UNFIT, total.isNull() & F.col("total_spent_aud").isNotNull()).withColumn("total_spent_aud", total)
    path = new_version_path(paths.summary, version)
    write_bucketed_summary(fitted.select(*SUMMARY_STORED.fieldNames()), path, buckets)
    written = spark.read.schema(SUMMARY_STORED).parquet(path)
    _check_money(written.where(UNFIT), report_path)
    check_summary(written).write.mode("errorifexists").parquet(f"{report_path}/violations")
    return path


def _layered(validated: DataFrame, *others: str) -> DataFrame:
    """Validated rows as they are stored: each with its layer, and only that layer's values.

    The columns `others` are carried along."""
    rejected = F.col("reject_reason").isNotNull()
    silver = ~rejected & F.coalesce(F.col("currency") == DEFAULT_CURRENCY, F.lit(False))
    layer = F.when(rejected, QUARANTINE_LAYER).when(silver, SILVER_LAYER).otherwise(OTHER_CURRENCY_LAYER)
    kept = {c: F.when(silver, F.col(c)) for c in SILVER_COLUMNS if c != "ingestion_date"}
    kept |= {c: F.when(rejected, F.col(c)) for c in ("object_key", "line")}
    rows = validated.transform(convert_to_aud).transform(create_full_name).withColumnRenamed("file_id", "source_file_id")
    return rows.select(*[kept.get(c, F.col(c)).alias(c) for c in ROWS_STORED.fieldNames()], layer.alias("layer"), *others)


def _pending_ranges(pending: DataFrame, order: Column, low: int, high: int) -> Column:
    """Whether `order` lies near a pending version's, in at most MOST_RANGES ranges.

    One late or corrected object among older ones then does not make a scan read all
    that lies between them."""
    width = max(1, -(-(high - low + 1) // MOST_RANGES))
    step = F.floor((order - low) / width).alias("step")
    found = pending.groupBy(step).agg(F.min(order).alias("low"), F.max(order).alias("high")).orderBy("step").collect()
    ranges = []
    for r in found:
        if ranges and r.step == ranges[-1][0] + 1:
            ranges[-1] = (r.step, ranges[-1][1], r.high)
        else:
            ranges.append((r.step, r.low, r.high))
    return reduce(or_, [order.between(first, last) for _, first, last in ranges])


def _by_day(rows: DataFrame) -> DataFrame:
    """Bring each day's rows together, in several parts where a day has many or long objects.

    Parsing costs far more than its input's size suggests, so the session's number of
    shuffle partitions is kept: merged up to the advisory size, they leave cores idle.
    """
    run = F.coalesce(F.floor(F.col("line_no") / LINES_TOGETHER), F.lit(0))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_run", run).repartition(tasks, "ingestion_date", "_part", "_run").drop("_part", "_run")


def bronze_to_silver(
    spark: SparkSession, lines: DataFrame, pending: DataFrame, paths: LakePaths, load_id: str, parsed: bool = False
) -> None:
    """Write the pending versions' lines as the rows of load `load_id`: silver, the
    quarantine, and what neither takes; then count them by version and outcome.

    One write takes every layer, so lines are parsed once and need no cache. Lines are
    brought together by day before they are parsed, which spreads that work too.
    """
    parts = pending.groupBy("ingestion_date").agg(F.ceil(F.count(F.lit(1)) / OBJECTS_TOGETHER).alias("_parts"))
    objects = pending.join(parts, "ingestion_date").withColumn("_part", F.pmod("file_id", "_parts"))
    rows = lines.join(objects.select("file_id", "object_key", "ingestion_date", "_part"), "file_id")
    if parsed:
        rows = _by_day(_layered(with_reject_reason(rows), "_part"))
    else:
        rows = _layered(with_reject_reason(parse_lines(_by_day(rows), keep_line=True)))
    path = f"{paths.rows}/load_id={load_id}"
    write_by_layer_and_day(rows, path)
    written = spark.read.schema(StructType([*ROWS_STORED.fields, StructField("layer", StringType())])).parquet(path)
    usd = F.when(F.col("layer") == SILVER_LAYER, USD_OUTCOME).otherwise(OTHER_CURRENCY_OUTCOME)
    outcomes = (
        written.groupBy("source_file_id", "ingestion_date", F.coalesce("reject_reason", usd).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(*OUTCOMES_STORED.fieldNames())
    )
    write_once(outcomes, f"{paths.outcomes}/load_id={load_id}")


def silver_to_gold(
    spark: SparkSession, paths: LakePaths, manifest: DataFrame, days, report_path: str, affected_path: str | None = None
) -> None:
    """Recompute and replace the gold slices of `days` from current silver.

    Reads only those days' silver partitions. A day left without silver rows has
    its slice replaced by an empty one. With `affected_path`, the customers
    holding gold rows on those days before or after the rewrite are written
    there first (the old slices are read before they are replaced).

    Gold is written as it is rolled up, without a cache. A total that money cannot
    hold stops that write before any slice is replaced.
    """
    silver = read_silver(spark, paths.root, manifest, days)
    gold = summarize_customers(silver).select(*GOLD_COLUMNS)
    if affected_path is not None:
        before = read_gold(spark, paths.root, days).select("customer_id")
        before.unionByName(silver.select("customer_id")).distinct().write.mode("errorifexists").parquet(affected_path)
    total = F.coalesce("total_spent_aud", F.raise_error(F.lit("a gold total is too large for money")))
    try:
        write_parquet_partitioned(
            gold.withColumn("total_spent_aud", total), paths.gold, ("year", "month", "day"), rebalance=True
        )
    except Exception:
        _check_money(gold.where(F.col("total_spent_aud").isNull()), report_path)
        raise
    loaded = read_outcomes(spark, paths.root, manifest).where(F.col("ingestion_date").isin(list(days)) & (F.col("outcome") == USD_OUTCOME))
    found = {r.ingestion_date for r in loaded.select("ingestion_date").distinct().collect()}
    for d in sorted(set(days) - found):
        clear_partition(spark, _GOLD_STORED, f"{paths.gold}/year={d.year}/month={d.month}/day={d.day}")


def unmerged(baseline: DataFrame) -> DataFrame:
    """The prior summary as the target of the first merge."""
    return baseline.select(*SUMMARY_COLUMNS).withColumn(NAMED_BY_STAGING, F.lit(False))


def merged_staging(spark: SparkSession, version) -> DataFrame:
    """Every staging row merged into the summary up to a published version."""
    if version is None or version.merged_path is None:
        return spark.createDataFrame([], STAGING)
    return spark.read.schema(STAGING).parquet(version.merged_path)


def recompute_customers(
    spark: SparkSession, root: str, baseline: DataFrame, previous: DataFrame, staged: DataFrame, affected: DataFrame, at
) -> DataFrame:
    """The summary after some gold days were rewritten, recomputing only the
    customers those days touch.

    Affected customers are rebuilt from the baseline, all of their gold rows and
    the staging rows merged before; every other customer keeps its previous row.
    """
    keys = affected.select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct()
    # With keys of one type, rows stay where the join brought them when they are folded.
    of_them = lambda rows: rows.withColumn("customer_id", F.col("customer_id").cast("bigint")).join(keys, "customer_id", "left_semi")
    rebuilt = merge_stored(unmerged(of_them(baseline)), fold_gold(of_them(read_gold(spark, root)), WIDE_MONEY), at)
    rebuilt = merge_stored(rebuilt, fold_staging(of_them(staged), WIDE_MONEY), at, staging=True)
    rebuilt = restamp(rebuilt, of_them(previous), at)
    return previous.select(*rebuilt.columns).join(keys, "customer_id", "left_anti").unionByName(rebuilt)


def _journaled_days(spark: SparkSession, journal: str) -> set:
    """Ingestion days recorded by every attempt since the last published load."""
    days = read_if_present(spark, "ingestion_date date", f"{journal}/*/days")
    return {r.ingestion_date for r in days.collect()} if days is not None else set()


def load(
    spark: SparkSession,
    root: str,
    notices: DataFrame,
    lines: DataFrame,
    snapshot: DataFrame | None = None,
    *,
    file_ids=None,
    day: dt.date | None = None,
    at: dt.datetime | None = None,
    prefix: str = DEFAULT_BRONZE_PREFIX,
    preview_rows: int = 0,
    summary_buckets: int | None = None,
    through: str = "summary",
    parsed: bool = False,
) -> LoadReport:
    """Load landed drops into the lake at `root` and publish a new summary version.

    `notices` are object-created notices (any subset, repeats allowed), `lines`
    the objects' lines. `snapshot` is the prior summary, used on the first load
    only. Restrict the load to some versions with `file_ids`, or to one
    ingestion `day`; by default every pending version is loaded. The summary is
    written in `summary_buckets` buckets by customer_id (default: by its number of
    customers), so the next load's merge reads it in place.

    The first load of a lake may stop early: `through="silver"` or `"gold"`
    publishes only the layers up to that one, and the next load builds the rest.

    With `parsed`, `lines` are rows of `sources.bronze.read_bronze_csv`.
    """
    paths = LakePaths(root)
    at = at or run_time()
    report_path = f"{paths.reports}/{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    prev = latest_version(spark, root)
    if through not in ("silver", "gold", "summary") or (through != "summary" and prev is not None):
        raise ValueError("through is silver, gold or summary, and only the first load may stop before the summary")

    if prev is None:
        baseline_path = new_version_path(paths.baseline, 0)
        base = snapshot if snapshot is not None else spark.createDataFrame([], SUMMARY)
        write_once(base.select(*SUMMARY_COLUMNS), baseline_path)
    else:
        baseline_path = prev.baseline_path

    versions = file_versions(notices, prefix)
    scoped = versions
    if file_ids is not None:
        scoped = scoped.where(F.col("file_id").isin([int(f) for f in file_ids]))
    if day is not None:
        scoped = scoped.where(F.col("ingestion_date") == F.lit(day))
    # The scoped versions are written once: the skipped-files report and the
    # pending set are both read from this small table.
    scoped.write.mode("errorifexists").parquet(f"{report_path}/versions")
    scoped = spark.read.parquet(f"{report_path}/versions")

    manifest = read_manifest(spark, root, prev)
    _pending_versions(scoped, manifest).write.mode("errorifexists").parquet(f"{report_path}/pending")
    pending = spark.read.parquet(f"{report_path}/pending")
    # What a scan can skip lines by: row groups by file_id, CSV files by the time they were written.
    order = F.unix_micros("event_time") if parsed else F.col("file_id")
    per_day = pending.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("replaces").cast("int")).alias("r"),
        F.min(order).alias("low"),
        F.max(order).alias("high"),
    ).collect()
    n_pending = sum(r.n for r in per_day)
    replaces = any(r.r for r in per_day)
    journal = _journal(paths, prev)
    unfinished = _journaled_days(spark, journal)
    if n_pending == 0 and prev is not None and not unfinished:
        return LoadReport(root, prev.version, 0, [], False, report_path)
    days = sorted(r.ingestion_date for r in per_day)

    def write_layers(load_id):
        if not n_pending:
            return
        # The join implies these ranges.
        some = lines.where(_pending_ranges(pending, order, min(r.low for r in per_day), max(r.high for r in per_day)))
        if parsed:
            some = some.drop("file_path", "event_time", "ingestion_date")  # the pending versions have their own
        bronze_to_silver(spark, some, pending, paths, load_id, parsed)

    changes = pending.withColumn("withdrawn", F.lit(False))
    return _publish(
        spark, paths, prev, baseline_path, manifest, changes, write_layers, days, journal,
        replaces=replaces, files=n_pending, at=at, report_path=report_path,
        preview_rows=preview_rows, summary_buckets=summary_buckets, through=through,
    )


def withdraw(spark: SparkSession, root: str, object_keys: list[str], *, at: dt.datetime | None = None, until: dt.datetime | None = None) -> LoadReport:
    """Take wrongly delivered objects back out of the lake and publish the summary without them.

    `object_keys` are decoded. All versions of them stored up to `until` (default:
    now) stay out, whether loaded before or not; a later version is loaded like any
    other. The days they belong to are recomputed. Keys withdrawn before change nothing.
    """
    paths, prev, at = LakePaths(root), latest_version(spark, root), at or run_time()
    if prev is None or prev.summary_path is None:
        raise ValueError(f"no summary has been published under {root}")
    report_path = f"{paths.reports}/{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    manifest = read_manifest(spark, root, prev)
    keys = spark.createDataFrame([(k,) for k in dict.fromkeys(object_keys)], "object_key string")
    stop = F.greatest(F.lit(until or at).cast("timestamp"), "event_time")
    found = keys.join(manifest, "object_key", "left").where("withdrawn IS NOT TRUE")
    found.withColumn("event_time", stop).write.mode("errorifexists").parquet(f"{report_path}/withdrawn")
    changes = spark.read.schema(MANIFEST).parquet(f"{report_path}/withdrawn")
    journal = _journal(paths, prev)
    if changes.isEmpty() and not _journaled_days(spark, journal):
        return LoadReport(root, prev.version, 0, [], False, report_path)
    days = sorted(r.ingestion_date for r in changes.where("ingestion_date IS NOT NULL").select("ingestion_date").distinct().collect())
    return _publish(
        spark, paths, prev, prev.baseline_path, manifest, changes.withColumn("withdrawn", F.lit(True)), lambda load_id: None, days, journal,
        replaces=True, files=0, at=at, report_path=report_path,
    )


def _journal(paths: LakePaths, prev) -> str:
    """Where attempts since a published manifest are on record. Staging merges keep
    that manifest, and a published load replaces it."""
    return f"{paths.root}/journal/{prev.manifest_path.rsplit('/', 1)[-1] if prev is not None else 'first'}"


def _publish(
    spark: SparkSession,
    paths: LakePaths,
    prev,
    baseline_path: str,
    manifest: DataFrame,
    changes: DataFrame,
    write_layers,
    days: list,
    journal: str,
    *,
    replaces: bool,
    files: int,
    at: dt.datetime,
    report_path: str,
    preview_rows: int = 0,
    summary_buckets: int | None = None,
    through: str = "summary",
) -> LoadReport:
    """Publish a version whose manifest has the rows of `changes` in place of their keys' old ones.

    `write_layers` writes the silver rows the new manifest names, under the load id it
    is given; gold and the summary are then recomputed for `days`.
    """
    root = paths.root
    version = (prev.version + 1) if prev is not None else 1
    manifest_path = new_version_path(paths.manifest, version)
    load_id = manifest_path.rsplit("/", 1)[-1]
    changes = changes.withColumn("load_id", F.lit(load_id))
    new_manifest = manifest.join(changes.select("object_key"), "object_key", "left_anti").unionByName(
        changes.select(*MANIFEST.fieldNames())
    )
    write_once(new_manifest, manifest_path)
    new_manifest = spark.read.schema(MANIFEST).parquet(manifest_path)
    write_layers(load_id)

    # Days an earlier, unpublished attempt may have rewritten are recomputed as
    # well, so gold always matches the manifest being published.
    attempt = f"{journal}/{uuid.uuid4().hex}"
    if days:
        # Journal this attempt's days first, then read every attempt's days.
        spark.createDataFrame([(d,) for d in days], "ingestion_date date").coalesce(1).write.parquet(
            f"{attempt}/days"
        )
    days = sorted(set(days) | _journaled_days(spark, journal))
    has_summary = prev is not None and prev.summary_path is not None
    merged_path = prev.merged_path if prev is not None else None
    # With staged money in the summary, a new day may bring a customer's proper name.
    incremental = bool(
        has_summary
        and not replaces
        and merged_path is None
        and days
        and prev.last_day is not None
        and min(days) > prev.last_day
    )
    affected_path = f"{attempt}/customers" if has_summary and days and not incremental else None
    if days and through != "silver":
        silver_to_gold(spark, paths, new_manifest, days, report_path, affected_path)
    preview = []
    if preview_rows:
        preview = show_sample_data(
            read_silver(spark, root, new_manifest, days).select(*SILVER_COLUMNS), preview_rows
        ).collect()
    if through != "summary":
        # On record under the new manifest, these days are unfinished work to the next load.
        rest = spark.createDataFrame([(d,) for d in days], "ingestion_date date").coalesce(1)
        rest.write.parquet(f"{paths.root}/journal/{load_id}/{uuid.uuid4().hex}/days")
        append_log(spark, root, version, manifest_path, None, baseline_path, None, files, at)
        return LoadReport(root, version, files, days, False, report_path, preview)

    baseline = spark.read.schema(SUMMARY).parquet(baseline_path)
    previous = read_stored_summary(spark, root, prev) if has_summary else unmerged(baseline)
    if incremental:
        delta = fold_gold(read_gold(spark, root, days), WIDE_MONEY)
        summary = merge_stored(previous, delta, at)
    elif affected_path is not None:
        # Every attempt's customers: this one's were just written, so the folder exists.
        affected = spark.read.schema("customer_id int").parquet(f"{journal}/*/customers")
        summary = recompute_customers(spark, root, baseline, previous, merged_staging(spark, prev), affected, at)
    elif has_summary:
        summary = previous  # a key was withdrawn that no day knew
    else:
        summary = merge_stored(previous, fold_gold(read_gold(spark, root), WIDE_MONEY), at)
    buckets = summary_buckets or summary_buckets_for(previous.count())
    summary_path = write_summary(spark, paths, version, summary, buckets, report_path)

    last_days = [d for d in [prev.last_day if prev is not None else None, *days] if d is not None]
    append_log(
        spark,
        root,
        version,
        manifest_path,
        summary_path,
        baseline_path,
        max(last_days) if last_days else None,
        files,
        at,
        buckets,
        merged_path,
    )
    return LoadReport(root, version, files, days, incremental, report_path, preview)


def load_folder(spark: SparkSession, folder: str, root: str, **kwargs) -> LoadReport:
    """`load` over the landing tables in `folder` (notices, lines, prior summary)."""
    return load(
        spark,
        root,
        read_notices(spark, folder),
        read_lines(spark, folder),
        read_snapshot(spark, folder),
        **kwargs,
    )


def load_csv_folder(
    spark: SparkSession, bronze_root: str, root: str, snapshot: DataFrame | None = None, *, prefix: str = DEFAULT_BRONZE_PREFIX, **kwargs
) -> LoadReport:
    """`load` over the CSV drops in the dated folders (YYYY/MM/DD) under `bronze_root`.

    Files loaded before are left alone; a file rewritten since replaces its rows.
    """
    notices = file_notices(list_bronze_files(spark, bronze_root), bronze_root, prefix)
    return load(spark, root, notices, read_bronze_csv(spark, bronze_root), snapshot, prefix=prefix, parsed=True, **kwargs)


def current_silver(spark: SparkSession, root: str) -> DataFrame:
    """The published silver rows, in silver's column order."""
    return read_silver(spark, root).select(*SILVER_COLUMNS)


def current_gold(spark: SparkSession, root: str) -> DataFrame:
    """All gold rows, in gold's column order."""
    return read_gold(spark, root).select(*GOLD_COLUMNS)
