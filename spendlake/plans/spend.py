"""Spend analytics over silver and gold: daily totals, rankings, lags, identities.

Exact distinct counts are computed in two grouped phases (first by the
distinct key, then by the report key) instead of a COUNT(DISTINCT) that would
expand every row; the first phase is combined map-side, so a hot customer never
reaches one task whole.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.fields import exact_aud, sum_aud
from spendlake.operators.ranking import top_customers_per_day as rank_per_day
from spendlake.plans.derived import LANDING_SQL, gold_rows, silver_rows
from spendlake.sources.tables import read_snapshot

# ASCII upper- and lower-case letters, for a case fold that leaves other
# characters untouched.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Purchases are late when dated more than so many days before their drop.
LATE_DAYS = 30
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; its rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def daily_spend(silver: DataFrame) -> DataFrame:
    """Per ingestion day: purchases, distinct customers, refunds and exact AUD total."""
    per_customer = silver.groupBy("ingestion_date", "customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"),
        sum_aud(exact_aud(F.col("amount"))).alias("total"),
    )
    return per_customer.groupBy("ingestion_date").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("refunds").cast("bigint").alias("refunds"),
        sum_aud(F.col("total")).alias("total_spent_aud"),
    )


def daily_usd_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingestion day, the USD purchases loaded from the current drops."""
    return daily_spend(silver_rows(spark, folder))


def top_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For each ingestion day, the five customers with the highest AUD spend."""
    return rank_per_day(gold_rows(spark, folder), 5)


def new_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Customers first seen in silver per day, split by whether the summary knew them."""
    first_day = silver_rows(spark, folder).groupBy("customer_id").agg(
        F.min("ingestion_date").alias("ingestion_date")
    )
    known = read_snapshot(spark, folder).select(
        F.col("customer_id").alias("_known_id"), F.lit(True).alias("_known")
    )
    joined = first_day.join(
        known, first_day["customer_id"].cast("bigint") == known["_known_id"], "left"
    )
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.groupBy("ingestion_date").agg(
        F.count(F.when(~is_known, 1)).alias("new_customers"),
        F.count(F.when(is_known, 1)).alias("returning_customers"),
    )


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary customers with no USD purchase in any current drop."""
    buyers = silver_rows(spark, folder).select(
        F.col("customer_id").cast("bigint").alias("customer_id")
    ).distinct()
    return (
        read_snapshot(spark, folder)
        .join(buyers, "customer_id", "left_anti")
        .select("customer_id", "full_name", "email", "total_spent_aud", "last_purchase_date")
    )


def repeated_purchase_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase ids found on two or more silver rows, with their days and AUD total."""
    per_day = (
        silver_rows(spark, folder)
        .where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id", "ingestion_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            sum_aud(exact_aud(F.col("amount"))).alias("total"),
        )
    )
    return (
        per_day.groupBy("purchase_id")
        .agg(
            F.sum("n").cast("bigint").alias("silver_rows"),
            F.count(F.lit(1)).cast("bigint").alias("ingestion_days"),
            sum_aud(F.col("total")).alias("aud_total"),
        )
        .where(F.col("silver_rows") >= 2)
    )


def customers_with_many_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose gold rows carry more than one (full_name, email) pair."""
    pairs = gold_rows(spark, folder).select("customer_id", "full_name", "email").distinct()
    folded_email = F.translate(F.col("email"), _UPPER, _LOWER)
    stats = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("identities"),
        F.count_distinct("full_name").alias("names"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct(folded_email).alias("folded"),
    )
    return stats.where(F.col("identities") >= 2).select(
        "customer_id",
        F.col("identities").cast("bigint").alias("identities"),
        F.col("names").cast("bigint").alias("names"),
        F.col("emails").cast("bigint").alias("emails"),
        ((F.col("emails") >= 2) & (F.col("folded") == 1)).alias("case_only"),
    )


def purchase_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per day of lag between purchase date and the drop's ingestion day."""
    lagged = silver_rows(spark, folder).withColumn(
        "lag_days", F.datediff("ingestion_date", "purchase_date").cast("int")
    )
    per_customer = lagged.groupBy("lag_days", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        sum_aud(exact_aud(F.col("amount"))).alias("total"),
    )
    return per_customer.groupBy("lag_days").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        sum_aud(F.col("total")).alias("aud_total"),
    )


def late_purchase_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingestion day, the share of silver rows and of their AUD dated more than LATE_DAYS days before the drop."""
    value = exact_aud(F.col("amount"))
    late = F.datediff("ingestion_date", "purchase_date") > LATE_DAYS
    sums = silver_rows(spark, folder).groupBy("ingestion_date").agg(
        F.avg(late.cast("int")).alias("row_share"),
        sum_aud(F.when(late, value).otherwise(F.lit(0))).cast("double").alias("_late"),
        sum_aud(value).cast("double").alias("_all"),
    )
    return sums.select("ingestion_date", "row_share", (F.col("_late") / F.nullif("_all", F.lit(0.0))).alias("aud_share"))


def monthly_spend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """AUD spend per month of purchase: what each month of ingestion added, and what was known after it."""
    month = lambda day: F.trunc(day, "month")
    added = (
        silver_rows(spark, folder)
        .groupBy(month("purchase_date").alias("purchase_month"), month("ingestion_date").alias("ingestion_month"))
        .agg(F.count(F.lit(1)).alias("purchases"), sum_aud(exact_aud(F.col("amount"))).alias("added_aud"))
    )
    so_far = Window.partitionBy("purchase_month").orderBy("ingestion_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("known_aud", F.sum("added_aud").over(so_far).cast("decimal(38,6)"))


def identity_history(gold: DataFrame) -> DataFrame:
    """Each customer's names and e-mails with the days from and until which they held.

    A day's identity is that of the gold row with the latest purchase. The windows
    see one row per customer and day, so the calendar bounds even the busiest one.
    """
    pick = F.struct((-F.unix_date("last_purchase_date")).alias("age"), "full_name", "email")
    daily = gold.groupBy("customer_id", "ingestion_date").agg(F.min(pick).alias("pick"))
    days = Window.partitionBy("customer_id").orderBy("ingestion_date")
    identity = F.struct("pick.full_name", "pick.email")
    starts = daily.select("customer_id", "ingestion_date", identity.alias("identity")).withColumn("before", F.lag("identity").over(days))
    starts = starts.where(F.col("before").isNull() | (F.col("before") != F.col("identity")))
    return starts.select(
        "customer_id",
        "identity.full_name",
        "identity.email",
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(days).alias("valid_to"),
    )


def customer_identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """The names and e-mails customers bought under, where the summary keeps only the first."""
    return identity_history(gold_rows(spark, folder))


def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct USD customers per day, from a HyperLogLog++ sketch."""
    return (
        silver_rows(spark, folder)
        .groupBy("ingestion_date")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers_est"))
    )


def approx_purchase_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, approximate median and 95th percentile of USD purchases in AUD."""
    q = F.percentile_approx("amount_aud", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        silver_rows(spark, folder)
        .groupBy("ingestion_date")
        .agg(q.alias("_q"))
        .select(
            "ingestion_date",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
        )
    )


# Reference SQL (DuckDB) for the exact reports above; the tests compare each
# report with its statement. Approximate reports are checked against exact
# answers within their stated error instead.
DAILY_USD_SPEND_SQL = LANDING_SQL + """
SELECT ingestion_date, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       sum(CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6))) AS total_spent_aud
FROM silver GROUP BY ingestion_date
"""

TOP_CUSTOMERS_PER_DAY_SQL = LANDING_SQL + """
, day_totals AS (
  SELECT ingestion_date, customer_id, sum(total_spent_aud) AS day_total
  FROM gold GROUP BY ALL
), ranked_days AS (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date
                               ORDER BY day_total DESC, customer_id) AS rank
  FROM day_totals
)
SELECT ingestion_date, CAST(rank AS INTEGER) AS rank, customer_id,
       CAST(day_total AS DECIMAL(38, 6)) AS day_total
FROM ranked_days WHERE rank <= 5
"""

NEW_CUSTOMERS_PER_DAY_SQL = LANDING_SQL + """
, first_days AS (
  SELECT customer_id, min(ingestion_date) AS ingestion_date FROM silver GROUP BY customer_id
)
SELECT f.ingestion_date,
       count(*) FILTER (WHERE s.customer_id IS NULL) AS new_customers,
       count(*) FILTER (WHERE s.customer_id IS NOT NULL) AS returning_customers
FROM first_days f LEFT JOIN summary_snapshot s ON s.customer_id = f.customer_id
GROUP BY f.ingestion_date
"""

DORMANT_CUSTOMERS_SQL = LANDING_SQL + """
SELECT customer_id, full_name, email, total_spent_aud, last_purchase_date
FROM summary_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM silver x WHERE x.customer_id = s.customer_id)
"""

REPEATED_PURCHASE_IDS_SQL = LANDING_SQL + """
SELECT purchase_id, count(*) AS silver_rows, count(DISTINCT ingestion_date) AS ingestion_days,
       sum(CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6))) AS aud_total
FROM silver WHERE purchase_id IS NOT NULL
GROUP BY purchase_id HAVING count(*) >= 2
"""

CUSTOMERS_WITH_MANY_IDENTITIES_SQL = LANDING_SQL + """
, pairs AS (SELECT DISTINCT customer_id, full_name, email FROM gold)
SELECT customer_id, count(*) AS identities, count(DISTINCT full_name) AS names,
       count(DISTINCT email) AS emails,
       count(DISTINCT email) >= 2
         AND count(DISTINCT translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz')) = 1 AS case_only
FROM pairs GROUP BY customer_id HAVING count(*) >= 2
"""

PURCHASE_LAG_HISTOGRAM_SQL = LANDING_SQL + """
SELECT CAST(ingestion_date - purchase_date AS INTEGER) AS lag_days, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers,
       sum(CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6))) AS aud_total
FROM silver GROUP BY ALL
"""

LATE_PURCHASE_SHARE_PER_DAY_SQL = LANDING_SQL + """
, valued AS (
  SELECT ingestion_date, ingestion_date - purchase_date > 30 AS late,
         CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6)) AS aud
  FROM silver
)
SELECT ingestion_date, count(*) FILTER (late) / count(*) AS row_share,
       CAST(coalesce(sum(aud) FILTER (late), 0) AS DOUBLE) / nullif(CAST(sum(aud) AS DOUBLE), 0) AS aud_share
FROM valued GROUP BY ingestion_date
"""

MONTHLY_SPEND_RESTATEMENTS_SQL = LANDING_SQL + """
, added AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month,
         CAST(date_trunc('month', ingestion_date) AS DATE) AS ingestion_month, count(*) AS purchases,
         sum(CAST(CAST(amount * 1.5 AS VARCHAR) AS DECIMAL(38, 6))) AS added_aud
  FROM silver GROUP BY ALL
)
SELECT *, sum(added_aud) OVER (PARTITION BY purchase_month ORDER BY ingestion_month) AS known_aud FROM added
"""

CUSTOMER_IDENTITY_HISTORY_SQL = LANDING_SQL + """
, daily AS (
  SELECT customer_id, ingestion_date, full_name, email FROM gold
  QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_date
    ORDER BY last_purchase_date DESC, full_name NULLS FIRST, email NULLS FIRST) = 1
), compared AS (
  SELECT *, row_number() OVER days = 1 OR full_name IS DISTINCT FROM lag(full_name) OVER days
         OR email IS DISTINCT FROM lag(email) OVER days AS starts
  FROM daily WINDOW days AS (PARTITION BY customer_id ORDER BY ingestion_date)
)
SELECT customer_id, full_name, email, ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY customer_id ORDER BY ingestion_date) AS valid_to
FROM compared WHERE starts
"""
