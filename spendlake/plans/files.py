"""Reports on delivered files and their lines: status, parsing, validation, quality.

Every function takes the SparkSession and the folder holding the landing tables
and returns a lazy DataFrame over the whole tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.rollup import count_and_sum
from spendlake.operators.transforms import DEFAULT_CURRENCY
from spendlake.operators.versions import (
    correction_diff,
    current_loadable,
    file_status,
    late_versions,
    replayed_keys,
)
from spendlake.plans.derived import LANDING_SQL, csv_rows, current_rows, versions
from spendlake.operators.validate import with_reject_reason
from spendlake.schemas import BRONZE_COLUMNS, EXPECTED_HEADER
from spendlake.sources.tables import read_lines

USD_OUTCOME = "usd"
OTHER_CURRENCY_OUTCOME = "other_currency"


def landed_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered object version: current, superseded, not_csv or bad_path."""
    return file_status(versions(spark, folder))


def parse_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every '.csv' object version parsed into the bronze schema."""
    return csv_rows(spark, folder).select("file_id", "line_no", *BRONZE_COLUMNS, "malformed")


def validate_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rejection reason of every parsed row, NULL when it is valid."""
    return with_reject_reason(csv_rows(spark, folder)).select(
        "file_id", "line_no", "reject_reason"
    )


def outcome() -> "F.Column":
    """Rejection reason, or 'usd' / 'other_currency' for valid rows."""
    return F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("currency") == DEFAULT_CURRENCY, F.lit(USD_OUTCOME)).otherwise(
            F.lit(OTHER_CURRENCY_OUTCOME)
        ),
    )


def reject_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (ingestion_date, outcome) over current loadable versions."""
    return (
        current_rows(spark, folder)
        .groupBy("ingestion_date", outcome().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def rows_read_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, valid and USD per current loadable version; zeros when empty."""
    valid = F.col("reject_reason").isNull()
    counts = (
        current_rows(spark, folder)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(valid, 1)).alias("rows_valid"),
            F.count(F.when(valid & (F.col("currency") == DEFAULT_CURRENCY), 1)).alias("rows_usd"),
        )
    )
    catalog = current_loadable(versions(spark, folder)).select("file_id", "ingestion_date")
    return catalog.join(counts, "file_id", "left").select(
        "file_id",
        "ingestion_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_valid", "rows_usd")],
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of current loadable versions with raw text, key, day and reason."""
    rejected = current_rows(spark, folder, keep_line=True).where(
        F.col("reject_reason").isNotNull()
    )
    return rejected.select(
        "file_id", "line_no", "object_key", "ingestion_date", "line", "reject_reason"
    )


def reject_reasons_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per current loadable version and reason, with the version's
    key and day, so a broken export can be traced to the object that carried it."""
    return (
        current_rows(spark, folder)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("file_id", "object_key", "ingestion_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def dropped_currency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows whose currency is not exactly USD, per day and raw currency text."""
    rows = current_rows(spark, folder).where(
        F.col("reject_reason").isNull()
        & ~F.col("currency").eqNullSafe(F.lit(DEFAULT_CURRENCY))
    )
    return count_and_sum(rows, ("ingestion_date", "currency"), "amount").withColumnRenamed("total", "amount_total")


def nonstandard_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Current loadable versions whose line 1 is not the expected column list."""
    headers = read_lines(spark, folder).where(F.col("line_no") == 1).select(
        "file_id", F.col("line").alias("header")
    )
    catalog = current_loadable(versions(spark, folder)).select("file_id", "ingestion_date")
    return catalog.join(headers, "file_id", "left").where(
        ~F.col("header").eqNullSafe(F.lit(EXPECTED_HEADER))
    )


def replayed_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered more than once, telling identical replays from corrections."""
    return replayed_keys(versions(spark, folder), read_lines(spark, folder))


def correction_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the current version of a re-delivered key added or removed."""
    return correction_diff(versions(spark, folder), read_lines(spark, folder))


def late_arriving_files(spark: SparkSession, folder: str) -> DataFrame:
    """Current loadable versions that arrived after a drop for a later day."""
    return late_versions(versions(spark, folder))


# Reference SQL (DuckDB) for the reports above, over views named after the
# landing tables; the tests compare each report with its statement.
LANDED_FILE_STATUS_SQL = LANDING_SQL + """
SELECT file_id, object_key, ingestion_date, event_time, status, notices FROM versions
"""

PARSE_PURCHASE_LINES_SQL = LANDING_SQL + """
SELECT file_id, line_no, customer_id, first_name, last_name, email, purchase_id, purchase_date,
       amount, currency, malformed
FROM parsed
"""

VALIDATE_PURCHASE_ROWS_SQL = LANDING_SQL + """
SELECT file_id, line_no, reject_reason FROM validated
"""

REJECT_COUNTS_BY_DAY_SQL = LANDING_SQL + """
SELECT ingestion_date,
       coalesce(reject_reason, CASE WHEN currency = 'USD' THEN 'usd' ELSE 'other_currency' END)
         AS outcome,
       count(*) AS row_count
FROM current_rows GROUP BY ALL
"""

ROWS_READ_PER_FILE_SQL = LANDING_SQL + """
SELECT v.file_id, v.ingestion_date,
       count(r.line_no) AS rows_read,
       count(r.line_no) FILTER (WHERE r.reject_reason IS NULL) AS rows_valid,
       count(r.line_no) FILTER (WHERE r.reject_reason IS NULL AND r.currency = 'USD') AS rows_usd
FROM versions v LEFT JOIN current_rows r ON r.file_id = v.file_id
WHERE v.status = 'current'
GROUP BY v.file_id, v.ingestion_date
"""

REJECTED_PURCHASE_ROWS_SQL = LANDING_SQL + """
SELECT file_id, line_no, object_key, ingestion_date, line, reject_reason
FROM current_rows WHERE reject_reason IS NOT NULL
"""

DROPPED_CURRENCY_COUNTS_SQL = LANDING_SQL + """
SELECT ingestion_date, currency, count(*) AS row_count,
       CAST(sum(CAST(amount AS DECIMAL(38, 12))) AS DOUBLE) AS amount_total
FROM current_rows
WHERE reject_reason IS NULL AND currency IS DISTINCT FROM 'USD'
GROUP BY ALL
"""

NONSTANDARD_HEADERS_SQL = LANDING_SQL + """
SELECT v.file_id, v.ingestion_date, h.line AS header
FROM versions v LEFT JOIN purchase_lines h ON h.file_id = v.file_id AND h.line_no = 1
WHERE v.status = 'current'
  AND h.line IS DISTINCT FROM
      'customer_id,first_name,last_name,email,purchase_id,purchase_date,amount,currency'
"""

REPLAYED_OBJECT_KEYS_SQL = LANDING_SQL + """
, multi AS (
  SELECT object_key, count(*) AS versions, min(event_time) AS first_event_time,
         max(event_time) AS last_event_time,
         arg_max(file_id, (event_time, file_id)) AS current_file_id
  FROM versions GROUP BY object_key HAVING count(*) >= 2
), version_text AS (
  SELECT v.object_key, v.file_id,
         coalesce(string_agg(l.line_no || ':' || l.line, chr(10) ORDER BY l.line_no), '') AS body
  FROM versions v JOIN multi m USING (object_key)
  LEFT JOIN purchase_lines l ON l.file_id = v.file_id
  GROUP BY v.object_key, v.file_id
)
SELECT m.object_key, m.versions, m.first_event_time, m.last_event_time, m.current_file_id,
       count(DISTINCT t.body) = 1 AS identical
FROM multi m JOIN version_text t USING (object_key)
GROUP BY ALL
"""

CORRECTION_LINE_DIFF_SQL = LANDING_SQL + """
, ordered AS (
  SELECT object_key, file_id,
         row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, file_id DESC) AS pos
  FROM versions
), pairs AS (
  SELECT c.object_key, c.file_id AS cur, p.file_id AS prev
  FROM ordered c JOIN ordered p ON c.object_key = p.object_key AND c.pos = 1 AND p.pos = 2
), counts AS (
  SELECT pr.object_key, l.line,
         sum(CASE WHEN l.file_id = pr.cur THEN 1 ELSE -1 END) AS delta
  FROM pairs pr JOIN purchase_lines l ON l.file_id IN (pr.cur, pr.prev)
  WHERE l.line_no > 1
  GROUP BY pr.object_key, l.line
)
SELECT object_key, line, CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(abs(delta) AS BIGINT) AS copies
FROM counts WHERE delta <> 0
"""

LATE_ARRIVING_FILES_SQL = LANDING_SQL + """
SELECT c.file_id, c.ingestion_date, c.event_time, count(DISTINCT o.ingestion_date) AS later_days
FROM versions c JOIN versions o
  ON o.loadable AND o.ingestion_date > c.ingestion_date AND o.event_time < c.event_time
WHERE c.status = 'current'
GROUP BY c.file_id, c.ingestion_date, c.event_time
"""

REJECT_REASONS_BY_FILE_SQL = LANDING_SQL + """
SELECT file_id, object_key, ingestion_date, reject_reason, count(*) AS row_count
FROM current_rows WHERE reject_reason IS NOT NULL
GROUP BY ALL
"""
