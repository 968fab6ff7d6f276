"""Frames derived from the landing tables: versions, parsed rows, silver and gold.

These are lazy plans over the whole tables, shared by every report. The join of
object lines to their version catalog is an equi-join on file_id whose catalog
side has one row per object version; Spark's size estimate (and at run time
adaptive execution) broadcasts it when it is small, and otherwise falls back to
a sort-merge join whose skewed partitions (a backfill-sized drop) adaptive
execution splits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.parse import parse_lines
from spendlake.operators.rollup import summarize_customers
from spendlake.operators.transforms import (
    DEFAULT_CURRENCY,
    DEFAULT_RATE,
    convert_to_aud,
    create_full_name,
    filter_by_currency,
)
from spendlake.operators.validate import with_reject_reason
from spendlake.operators.versions import csv_versions, current_loadable, file_versions
from spendlake.schemas import SILVER_COLUMNS
from spendlake.sources.tables import read_lines, read_notices, spread_after


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered object version, classified (see `file_versions`)."""
    return file_versions(read_notices(spark, folder))


def lines_of(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of the versions in `catalog`, with the version's key and day attached.

    The catalog has one row per object version; Spark broadcasts it while it is
    small, and splits the skewed partitions of a shuffle join beyond that. A scan with fewer partitions than cores is
    spread only after the join, ahead of the CPU-heavy parsing.
    """
    side = catalog.select("file_id", "object_key", "ingestion_date")
    joined = lines.join(side, "file_id")
    return spread_after(joined, lines)


def parsed_rows(lines: DataFrame, catalog: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parsed rows of the catalog's versions, with reject_reason, key and day."""
    return with_reject_reason(parse_lines(lines_of(lines, catalog), keep_line))


def to_silver(
    validated: DataFrame, currency: str = DEFAULT_CURRENCY, rate: float = DEFAULT_RATE
) -> DataFrame:
    """Silver rows from validated rows: valid, exactly `currency`, converted, named.

    Keeps file_id and line_no for lineage next to the silver columns.
    """
    valid = validated.where(F.col("reject_reason").isNull())
    out = (
        valid.transform(filter_by_currency, currency)
        .transform(convert_to_aud, rate)
        .transform(create_full_name)
    )
    return out.select("file_id", "line_no", *SILVER_COLUMNS)


def current_rows(spark: SparkSession, folder: str, keep_line: bool = False) -> DataFrame:
    """Parsed and validated rows of every current loadable version."""
    return parsed_rows(
        read_lines(spark, folder), current_loadable(versions(spark, folder)), keep_line
    )


def csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows of every version whose key ends in '.csv', any path or version."""
    return parse_lines(
        lines_of(read_lines(spark, folder), csv_versions(versions(spark, folder)))
    )


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver over all current loadable versions, with file_id and line_no."""
    return to_silver(current_rows(spark, folder))


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Gold over all current loadable versions, with `ingestion_date` kept."""
    return summarize_customers(silver_rows(spark, folder))


# Reference SQL (DuckDB dialect) for the same derivation, used by the tests to
# check the Spark plans row for row. Views named after the landing tables must
# exist. It is a chain of common table expressions; each query appends its own
# final SELECT.
LANDING_SQL = r"""
WITH per_file AS (
  SELECT file_id, any_value(object_key) AS raw_key, any_value(event_time) AS event_time,
         count(*) AS notices
  FROM landed_files GROUP BY file_id
), keyed AS (
  SELECT *, coalesce(url_decode(replace(raw_key, '+', ' ')), raw_key) AS object_key FROM per_file
), key_parts AS (
  SELECT *, regexp_extract(object_key,
           '^datalake/bronze/([0-9]{1,9})/([0-9]{1,9})/([0-9]{1,9})/.', ['y', 'm', 'd']) AS p
  FROM keyed
), dated AS (
  SELECT * EXCLUDE (p),
         CASE WHEN p.y <> '' THEN CAST(try_strptime(
              lpad(p.y, 4, '0') || '-' || p.m || '-' || p.d, '%Y-%m-%d') AS DATE) END AS ingestion_date
  FROM key_parts
), ranked AS (
  SELECT *, ends_with(object_key, '.csv') AS is_csv,
         row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, file_id DESC) = 1
           AS is_current
  FROM dated
), versions AS (
  SELECT *, is_csv AND ingestion_date IS NOT NULL AS loadable,
         CASE WHEN NOT is_csv THEN 'not_csv' WHEN ingestion_date IS NULL THEN 'bad_path'
              WHEN NOT is_current THEN 'superseded' ELSE 'current' END AS status
  FROM ranked
), split AS (
  SELECT l.file_id, l.line_no, l.line, v.object_key, v.ingestion_date, v.status, v.loadable,
         regexp_extract_all(',' || l.line, ',((?:[^",]|"[^"]*(?:"|\z))*)', 1) AS f
  FROM purchase_lines l JOIN versions v ON l.file_id = v.file_id
  WHERE v.is_csv AND l.line_no > 1 AND l.line <> ''
), text_fields AS (
  SELECT * EXCLUDE (f), len(f) = 8 AS eight,
         nullif(replace(f[1], '"', ''), '') AS t1, nullif(replace(f[2], '"', ''), '') AS t2,
         nullif(replace(f[3], '"', ''), '') AS t3, nullif(replace(f[4], '"', ''), '') AS t4,
         nullif(replace(f[5], '"', ''), '') AS t5, nullif(replace(f[6], '"', ''), '') AS t6,
         nullif(replace(f[7], '"', ''), '') AS t7, nullif(replace(f[8], '"', ''), '') AS t8
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+') THEN TRY_CAST(t1 AS INTEGER) END AS customer_id,
    t2 AS first_name, t3 AS last_name, t4 AS email,
    CASE WHEN regexp_full_match(t5, '[+-]?[0-9]+') THEN TRY_CAST(t5 AS INTEGER) END AS purchase_id,
    CASE WHEN regexp_full_match(t6, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(t6, '%Y-%m-%d') AS DATE) END AS purchase_date,
    CASE WHEN regexp_full_match(t7, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(t7 AS DOUBLE) END AS amount,
    t8 AS currency
  FROM text_fields
), parsed AS (
  SELECT file_id, line_no, line, object_key, ingestion_date, status, loadable,
         customer_id, first_name, last_name, email, purchase_id, purchase_date, amount, currency,
         (NOT eight) OR (t1 IS NOT NULL AND customer_id IS NULL)
           OR (t5 IS NOT NULL AND purchase_id IS NULL) OR (t6 IS NOT NULL AND purchase_date IS NULL)
           OR (t7 IS NOT NULL AND amount IS NULL) AS malformed
  FROM typed
), validated AS (
  SELECT *,
    CASE WHEN malformed THEN 'malformed'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN amount IS NULL OR isnan(amount) OR isinf(amount) THEN 'invalid_amount'
         WHEN purchase_date IS NULL THEN 'missing_purchase_date'
         WHEN length(concat_ws(' ', first_name, last_name)) > 255
              OR coalesce(length(email), 0) > 255 THEN 'too_long' END AS reject_reason
  FROM parsed
), current_rows AS (
  SELECT * FROM validated WHERE status = 'current'
), silver AS (
  SELECT file_id, line_no, customer_id, first_name, last_name, email, purchase_id, purchase_date,
         amount, currency, amount * 1.5 AS amount_aud, concat_ws(' ', first_name, last_name) AS full_name,
         ingestion_date
  FROM current_rows WHERE reject_reason IS NULL AND currency = 'USD'
), gold AS (
  SELECT customer_id, full_name, email,
         sum(CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6))) AS total_spent_aud,
         min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
         CAST(year(ingestion_date) AS INTEGER) AS year, CAST(month(ingestion_date) AS INTEGER) AS month,
         CAST(day(ingestion_date) AS INTEGER) AS day, ingestion_date
  FROM silver GROUP BY ingestion_date, customer_id, full_name, email
), gold_fold AS (
  SELECT customer_id,
         first(full_name ORDER BY ingestion_date, first_purchase_date NULLS FIRST,
               full_name NULLS FIRST, email NULLS FIRST) AS full_name,
         first(email ORDER BY ingestion_date, first_purchase_date NULLS FIRST,
               full_name NULLS FIRST, email NULLS FIRST) AS email,
         CAST(sum(round(total_spent_aud, 2)) AS DECIMAL(18, 2)) AS total_spent_aud,
         min(first_purchase_date) AS first_purchase_date, max(last_purchase_date) AS last_purchase_date
  FROM gold GROUP BY customer_id
), loaded AS (
  SELECT coalesce(s.customer_id, CAST(g.customer_id AS BIGINT)) AS customer_id,
         CASE WHEN s.customer_id IS NOT NULL THEN s.full_name ELSE g.full_name END AS full_name,
         CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE g.email END AS email,
         CAST(coalesce(s.total_spent_aud + g.total_spent_aud, s.total_spent_aud, g.total_spent_aud)
              AS DECIMAL(18, 2)) AS total_spent_aud,
         least(s.first_purchase_date, g.first_purchase_date) AS first_purchase_date,
         greatest(s.last_purchase_date, g.last_purchase_date) AS last_purchase_date
  FROM summary_snapshot s FULL OUTER JOIN gold_fold g ON s.customer_id = g.customer_id
)
"""
