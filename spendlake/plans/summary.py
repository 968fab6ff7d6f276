"""The lifetime summary: rebuilding it, loading drops into it, and reporting on it.

The replay-safe summary is defined as the prior summary merged with the fold of
gold over every current object version. Because each key's current version is
chosen before anything is added, the result does not depend on arrival order,
on repeated notices or on how loads are split.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.fields import exact_aud, sum_aud, to_cents
from spendlake.operators.merge import merge_summary
from spendlake.operators.quality import check_summary
from spendlake.operators.ranking import top_customers
from spendlake.operators.rollup import fold_gold, staged_totals
from spendlake.plans.derived import LANDING_SQL, gold_rows, parsed_rows, silver_rows, to_silver, versions
from spendlake.plans.spend import QUANTILE_ACCURACY
from spendlake.runtime import run_time
from spendlake.sources.tables import read_lines, read_snapshot


def rebuild_summary_from_gold(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer folded from every gold row; no prior summary."""
    return fold_gold(gold_rows(spark, folder))


def loaded_summary(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """The prior summary with every current drop merged in, as one replay-safe load."""
    at = run_time() if at is None else at
    return merge_summary(read_snapshot(spark, folder), fold_gold(gold_rows(spark, folder)), at)


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest lifetime totals after all drops are loaded."""
    return top_customers(loaded_summary(spark, folder), 5)


def top_customers_in_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The top-five report run directly on the stored prior summary."""
    return top_customers(read_snapshot(spark, folder), 5)


def check_summary_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the prior summary that break the summary table's constraints."""
    return check_summary(read_snapshot(spark, folder))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime spend after the load."""
    qs = [0.5, 0.9, 0.99]
    est = (
        loaded_summary(spark, folder)
        .where(F.col("total_spent_aud").isNotNull())
        .agg(F.percentile_approx("total_spent_aud", qs, QUANTILE_ACCURACY).alias("_q"))
    )
    return est.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("v"))
        ).alias("_z")
    ).select(
        F.col("_z.q").cast("double").alias("q"),
        F.col("_z.v").cast("decimal(18,2)").alias("total_est"),
    )


def cohort_retention(summary: DataFrame, silver: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month bought again in later months.

    Silver is cut to one row per customer and month before it meets the summary, so
    the join holds no hot customer.
    """
    cohorts = summary.where("first_purchase_date IS NOT NULL").select("customer_id", F.trunc("first_purchase_date", "month").alias("cohort_month"))
    months = silver.select(F.col("customer_id").cast("bigint").alias("customer_id"), F.trunc("purchase_date", "month").alias("purchase_month")).distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = months.join(cohorts, "customer_id").groupBy("cohort_month", "purchase_month").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "purchase_month", "active_customers", "cohort_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention")
    )


def cohort_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention by first-purchase month, counting customers' history before these drops."""
    return cohort_retention(loaded_summary(spark, folder), silver_rows(spark, folder))


def summary_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's summary row after every ingestion day on which it changed.

    Equivalent to merging the days one at a time into the prior summary, but
    computed at once: per customer, a running sum and running bounds over its
    day folds (a window whose partitions hold one row per day, so even the
    busiest customer is bounded by the calendar), then the prior row on top.
    """
    staged = staged_totals(gold_rows(spark, folder))
    day_fold = staged.groupBy("customer_id", "ingestion_date").agg(
        F.sum("total_spent_aud").alias("day_total"),
        F.min("first_purchase_date").alias("day_first"),
        F.max("last_purchase_date").alias("day_last"),
        F.min(F.struct("first_purchase_date", "full_name", "email")).alias("pick"),
    )
    w = (
        Window.partitionBy("customer_id")
        .orderBy("ingestion_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = day_fold.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("ingestion_date").alias("as_of"),
        F.sum("day_total").over(w).alias("r_total"),
        F.min("day_first").over(w).alias("r_first"),
        F.max("day_last").over(w).alias("r_last"),
        F.first("pick").over(w).alias("r_pick"),
    )
    snap = read_snapshot(spark, folder).select(
        "customer_id",
        F.lit(True).alias("_known"),
        F.col("full_name").alias("s_name"),
        F.col("email").alias("s_email"),
        F.col("total_spent_aud").alias("s_total"),
        F.col("first_purchase_date").alias("s_first"),
        F.col("last_purchase_date").alias("s_last"),
    )
    j = running.join(snap, "customer_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return j.select(
        "as_of",
        "customer_id",
        F.when(known, F.col("s_name")).otherwise(F.col("r_pick.full_name")).alias("full_name"),
        F.when(known, F.col("s_email")).otherwise(F.col("r_pick.email")).alias("email"),
        F.coalesce(F.col("s_total") + F.col("r_total"), F.col("s_total"), F.col("r_total"))
        .cast("decimal(18,2)")
        .alias("total_spent_aud"),
        F.least("s_first", "r_first").alias("first_purchase_date"),
        F.greatest("s_last", "r_last").alias("last_purchase_date"),
    )


def naive_append_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose replay-safe total differs from adding every notice's drop once.

    The naive total adds, per notice of every loadable version (superseded ones
    and repeated notices included), that version's staged totals to the prior
    summary -- what an append-only loader would hold.
    """
    v = versions(spark, folder)
    loadable = v.where(F.col("loadable"))
    silver = to_silver(parsed_rows(read_lines(spark, folder), loadable))
    per_version = silver.groupBy("file_id", "customer_id", "full_name", "email").agg(
        sum_aud(exact_aud(F.col("amount"))).alias("total")
    )
    weighted = per_version.join(loadable.select("file_id", "notices"), "file_id").select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        (to_cents(F.col("total")) * F.col("notices")).alias("added"),
    )
    added = weighted.groupBy("customer_id").agg(F.sum("added").alias("added"))
    snap = read_snapshot(spark, folder).select("customer_id", F.col("total_spent_aud").alias("s_total"))
    naive = snap.join(added, "customer_id", "full_outer").select(
        "customer_id",
        F.coalesce(F.col("s_total") + F.col("added"), F.col("s_total"), F.col("added"))
        .cast("decimal(18,2)")
        .alias("naive_total"),
    )
    safe = loaded_summary(spark, folder).select(
        "customer_id", F.col("total_spent_aud").alias("safe_total")
    )
    both = safe.join(naive, "customer_id", "full_outer")
    return both.where(~F.col("safe_total").eqNullSafe(F.col("naive_total"))).select(
        "customer_id", "safe_total", "naive_total"
    )


# Reference SQL (DuckDB) for the summary reports; the tests compare each
# report with its statement. Columns stamped with the run's time are left out
# of the comparison.
REBUILD_SUMMARY_FROM_GOLD_SQL = LANDING_SQL + """
SELECT * FROM gold_fold
"""

LOADED_SUMMARY_SQL = LANDING_SQL + """
SELECT * FROM loaded
"""

TOP_CUSTOMERS_BY_SPEND_SQL = LANDING_SQL + """
SELECT customer_id, full_name, email, total_spent_aud FROM loaded
ORDER BY total_spent_aud DESC NULLS LAST, customer_id LIMIT 5
"""

TOP_CUSTOMERS_IN_SNAPSHOT_SQL = """
SELECT customer_id, full_name, email, total_spent_aud FROM summary_snapshot
ORDER BY total_spent_aud DESC NULLS LAST, customer_id LIMIT 5
"""

CHECK_SUMMARY_CONSTRAINTS_SQL = """
SELECT DISTINCT customer_id, violation FROM (
  SELECT NULL::BIGINT AS customer_id, 'null_key' AS violation
  FROM summary_snapshot WHERE customer_id IS NULL
  UNION ALL
  SELECT customer_id, 'duplicate_key' FROM summary_snapshot
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
  UNION ALL
  SELECT customer_id, 'name_too_long' FROM summary_snapshot WHERE length(full_name) > 255
  UNION ALL
  SELECT customer_id, 'email_too_long' FROM summary_snapshot WHERE length(email) > 255
)
"""

SUMMARY_CHANGE_HISTORY_SQL = LANDING_SQL + """
, day_fold AS (
  SELECT customer_id, ingestion_date,
         sum(round(total_spent_aud, 2)) AS day_total,
         min(first_purchase_date) AS day_first, max(last_purchase_date) AS day_last,
         first(full_name ORDER BY first_purchase_date NULLS FIRST, full_name NULLS FIRST,
               email NULLS FIRST) AS day_name,
         first(email ORDER BY first_purchase_date NULLS FIRST, full_name NULLS FIRST,
               email NULLS FIRST) AS day_email
  FROM gold GROUP BY customer_id, ingestion_date
), running AS (
  SELECT customer_id, ingestion_date AS as_of,
         sum(day_total) OVER w AS r_total, min(day_first) OVER w AS r_first,
         max(day_last) OVER w AS r_last, first_value(day_name) OVER w AS r_name,
         first_value(day_email) OVER w AS r_email
  FROM day_fold
  WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.as_of, CAST(r.customer_id AS BIGINT) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.full_name ELSE r.r_name END AS full_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE r.r_email END AS email,
       CAST(coalesce(s.total_spent_aud + r.r_total, s.total_spent_aud, r.r_total)
            AS DECIMAL(18, 2)) AS total_spent_aud,
       least(s.first_purchase_date, r.r_first) AS first_purchase_date,
       greatest(s.last_purchase_date, r.r_last) AS last_purchase_date
FROM running r LEFT JOIN summary_snapshot s ON s.customer_id = r.customer_id
"""

NAIVE_APPEND_DRIFT_SQL = LANDING_SQL + """
, all_silver AS (
  SELECT file_id, customer_id, full_name, email, amount FROM (
    SELECT file_id, customer_id, concat_ws(' ', first_name, last_name) AS full_name, email,
           amount
    FROM validated WHERE loadable AND reject_reason IS NULL AND currency = 'USD')
), per_version AS (
  SELECT file_id, customer_id, full_name, email,
         round(sum(CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6))), 2) AS staged
  FROM all_silver GROUP BY ALL
), added AS (
  SELECT CAST(p.customer_id AS BIGINT) AS customer_id, sum(p.staged * v.notices) AS added
  FROM per_version p JOIN versions v USING (file_id) GROUP BY 1
), naive AS (
  SELECT coalesce(s.customer_id, a.customer_id) AS customer_id,
         CAST(coalesce(s.total_spent_aud + a.added, s.total_spent_aud, a.added) AS DECIMAL(18, 2))
           AS naive_total
  FROM summary_snapshot s FULL OUTER JOIN added a ON s.customer_id = a.customer_id
)
SELECT coalesce(l.customer_id, n.customer_id) AS customer_id, l.total_spent_aud AS safe_total,
       n.naive_total
FROM loaded l FULL OUTER JOIN naive n ON l.customer_id = n.customer_id
WHERE l.total_spent_aud IS DISTINCT FROM n.naive_total
"""

COHORT_RETENTION_BY_MONTH_SQL = LANDING_SQL + """
, cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month,
         count(*) OVER (PARTITION BY date_trunc('month', first_purchase_date)) AS cohort_customers
  FROM loaded WHERE first_purchase_date IS NOT NULL
)
SELECT cohort_month, CAST(date_trunc('month', s.purchase_date) AS DATE) AS purchase_month,
       count(DISTINCT c.customer_id) AS active_customers, cohort_customers,
       count(DISTINCT c.customer_id) / cohort_customers AS retention
FROM silver s JOIN cohorts c ON c.customer_id = s.customer_id
GROUP BY cohort_month, date_trunc('month', s.purchase_date), cohort_customers
"""
