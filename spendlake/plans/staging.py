"""Staging: checking, folding and merging the keyless day rollups into the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.merge import change_report, merge_summary
from spendlake.operators.quality import check_staging_rows as staging_problems
from spendlake.operators.rollup import fold_staging
from spendlake.runtime import run_time
from spendlake.sources.tables import read_snapshot, read_staging

# Columns that make up one staged row, compared NULL-equal when loads are matched.
STAGED_VALUES = (
    "customer_id",
    "full_name",
    "email",
    "total_spent_aud",
    "first_purchase_date",
    "last_purchase_date",
)


def check_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows that cannot merge cleanly, each with its first problem."""
    return staging_problems(read_staging(spark, folder))


def fold_staging_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer from the keyless staging table, with rows folded."""
    return fold_staging(read_staging(spark, folder))


def merge_staging_into_summary(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """The prior summary with the folded staging delta merged in additively."""
    at = run_time() if at is None else at
    delta = fold_staging(read_staging(spark, folder)).drop("staged_rows")
    return merge_summary(read_snapshot(spark, folder), delta, at)


def merge_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every staged customer: inserted, updated or unchanged, totals before and after."""
    delta = fold_staging(read_staging(spark, folder)).drop("staged_rows")
    return change_report(read_snapshot(spark, folder), delta)


def ignored_identity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged names or e-mails that differ from the identity the summary keeps."""
    staged = (
        read_staging(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "full_name", "email")
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )
    kept = read_snapshot(spark, folder).select(
        "customer_id", F.col("full_name").alias("kept_name"), F.col("email").alias("kept_email")
    )
    j = staged.join(kept, "customer_id")
    same = F.col("full_name").eqNullSafe(F.col("kept_name")) & F.col("email").eqNullSafe(
        F.col("kept_email")
    )
    return j.where(~same).select(
        "customer_id",
        F.col("full_name").alias("staged_name"),
        F.col("email").alias("staged_email"),
        "kept_name",
        "kept_email",
        "staged_rows",
    )


def repeated_loads(staging: DataFrame) -> DataFrame:
    """Loads (rows sharing a load_date) whose multiset of rows equals an earlier load's.

    Each load is summarised by a signature -- its row count, distinct-row count
    and two independent 64-bit hash sums over its rows -- and loads with equal
    signatures are grouped. Each candidate is then verified exactly against the
    earliest load of its group by joining their (row, count) tables NULL-safely,
    so no group is ever expanded into all pairs and no load is collected.
    """
    row_key = F.to_json(F.struct(*STAGED_VALUES))
    counted = staging.groupBy("load_date", *STAGED_VALUES).agg(F.count(F.lit(1)).alias("copies"))
    hashed = counted.select(
        "load_date",
        *STAGED_VALUES,
        "copies",
        (F.xxhash64(row_key, F.lit(1)).cast("decimal(20,0)") * F.col("copies")).alias("h1"),
        (F.hash(row_key, F.lit(7)).cast("decimal(20,0)") * F.col("copies")).alias("h2"),
    )
    signature = hashed.groupBy("load_date").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("h1").alias("h1"),
        F.sum("h2").alias("h2"),
    )
    sig_cols = ["row_count", "distinct_rows", "h1", "h2"]
    anchors = signature.groupBy(*sig_cols).agg(F.min("load_date").alias("same_as"))
    candidates = signature.join(anchors, sig_cols).where(F.col("load_date") > F.col("same_as"))
    # Exact check: every distinct row of the candidate appears in its anchor
    # with the same number of copies (both have the same number of distinct rows).
    cand_rows = counted.join(candidates.select("load_date", "same_as"), "load_date")
    anchor_rows = counted.select(
        F.col("load_date").alias("same_as"),
        *[F.col(c).alias("a_" + c) for c in STAGED_VALUES],
        F.col("copies").alias("a_copies"),
    )
    cond = [cand_rows["same_as"] == anchor_rows["same_as"], cand_rows["copies"] == anchor_rows["a_copies"]]
    cond += [cand_rows[c].eqNullSafe(anchor_rows["a_" + c]) for c in STAGED_VALUES]
    matched = (
        cand_rows.join(anchor_rows, cond)
        .groupBy(cand_rows["load_date"])
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    verified = candidates.join(matched, "load_date").where(
        F.col("matched") == F.col("distinct_rows")
    )
    return verified.select("load_date", "same_as", F.col("row_count").cast("bigint").alias("row_count"))


def repeated_staging_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Staging loads that repeat an earlier load exactly (a day staged twice)."""
    return repeated_loads(read_staging(spark, folder))


# Reference SQL (DuckDB) for the staging reports, over views named after the
# landing tables; the tests compare each report with its statement.
CHECK_STAGING_ROWS_SQL = """
SELECT * FROM (
  SELECT *,
    CASE WHEN customer_id IS NULL THEN 'null_key'
         WHEN length(full_name) > 255 OR coalesce(length(email), 0) > 255 THEN 'too_long'
         WHEN total_spent_aud IS NULL THEN 'null_total' END AS problem
  FROM staging_rows
) WHERE problem IS NOT NULL
"""

FOLD_STAGING_SQL = """
WITH staged_fold AS (
  SELECT customer_id,
         first(full_name ORDER BY load_date NULLS FIRST, first_purchase_date NULLS FIRST,
               full_name NULLS FIRST, email NULLS FIRST) AS full_name,
         first(email ORDER BY load_date NULLS FIRST, first_purchase_date NULLS FIRST,
               full_name NULLS FIRST, email NULLS FIRST) AS email,
         CAST(sum(total_spent_aud) AS DECIMAL(18, 2)) AS total_spent_aud,
         min(first_purchase_date) AS first_purchase_date,
         max(last_purchase_date) AS last_purchase_date,
         count(*) AS staged_rows
  FROM staging_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
), merged AS (
  SELECT coalesce(s.customer_id, d.customer_id) AS customer_id,
         s.customer_id IS NOT NULL AS in_target, d.customer_id IS NOT NULL AS in_delta,
         s.total_spent_aud AS total_before,
         CASE WHEN s.customer_id IS NOT NULL THEN s.full_name ELSE d.full_name END AS full_name,
         CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE d.email END AS email,
         CAST(coalesce(s.total_spent_aud + d.total_spent_aud, s.total_spent_aud, d.total_spent_aud)
              AS DECIMAL(18, 2)) AS total_spent_aud,
         least(s.first_purchase_date, d.first_purchase_date) AS first_purchase_date,
         greatest(s.last_purchase_date, d.last_purchase_date) AS last_purchase_date,
         s.first_purchase_date AS t_first, s.last_purchase_date AS t_last
  FROM summary_snapshot s FULL OUTER JOIN staged_fold d ON s.customer_id = d.customer_id
)
"""

FOLD_STAGING_BY_CUSTOMER_SQL = FOLD_STAGING_SQL + """
SELECT customer_id, full_name, email, total_spent_aud, first_purchase_date, last_purchase_date,
       staged_rows
FROM staged_fold
"""

MERGE_STAGING_INTO_SUMMARY_SQL = FOLD_STAGING_SQL + """
SELECT customer_id, full_name, email, total_spent_aud, first_purchase_date, last_purchase_date
FROM merged
"""

MERGE_CHANGE_REPORT_SQL = FOLD_STAGING_SQL + """
SELECT customer_id,
       CASE WHEN NOT in_target THEN 'inserted'
            WHEN total_spent_aud IS DISTINCT FROM total_before
              OR first_purchase_date IS DISTINCT FROM t_first
              OR last_purchase_date IS DISTINCT FROM t_last THEN 'updated'
            ELSE 'unchanged' END AS change,
       total_before, total_spent_aud AS total_after
FROM merged WHERE in_delta
"""

IGNORED_IDENTITY_CHANGES_SQL = """
SELECT r.customer_id, r.full_name AS staged_name, r.email AS staged_email,
       s.full_name AS kept_name, s.email AS kept_email, count(*) AS staged_rows
FROM staging_rows r JOIN summary_snapshot s ON s.customer_id = r.customer_id
WHERE r.full_name IS DISTINCT FROM s.full_name OR r.email IS DISTINCT FROM s.email
GROUP BY ALL
"""

REPEATED_STAGING_LOADS_SQL = """
WITH row_text AS (
  SELECT load_date,
         coalesce(CAST(customer_id AS VARCHAR), '~') || '|' || coalesce(full_name, '~') || '|'
         || coalesce(email, '~') || '|' || coalesce(CAST(total_spent_aud AS VARCHAR), '~') || '|'
         || coalesce(CAST(first_purchase_date AS VARCHAR), '~') || '|'
         || coalesce(CAST(last_purchase_date AS VARCHAR), '~') AS rs
  FROM staging_rows
), bodies AS (
  SELECT load_date, count(*) AS row_count, string_agg(rs, chr(10) ORDER BY rs) AS body
  FROM row_text GROUP BY load_date
), firsts AS (
  SELECT body, min(load_date) AS same_as FROM bodies GROUP BY body
)
SELECT b.load_date, f.same_as, b.row_count
FROM bodies b JOIN firsts f USING (body) WHERE b.load_date > f.same_as
"""
