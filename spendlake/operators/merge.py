"""The additive upsert of a folded delta into the lifetime summary.

New customers are inserted; existing ones get totals added and date bounds
widened while their name and e-mail stay as stored, even when NULL. A NULL on
either side is ignored rather than erasing history. Both inputs hold one row
per customer, so the full outer join is a sort-merge join without skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.schemas import NAMED_BY_STAGING, SUMMARY_COLUMNS

# Wide enough for sums that the summary's own money column cannot hold.
WIDE_MONEY = "decimal(38,2)"

_VALUES = ("total_spent_aud", "first_purchase_date", "last_purchase_date")


def _stamp(at) -> Column:
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def merged_rows(target: DataFrame, delta: DataFrame, money: str = "decimal(18,2)") -> DataFrame:
    """Target and delta side by side after the full outer join on customer_id.

    `money` must hold every total.

    Columns: customer_id, in_target, in_delta, t_* (target values, including
    t_updated_at), and the merged full_name, email, total_spent_aud,
    first_purchase_date, last_purchase_date. A target that says which names came
    from staging gives those up to the delta, and the column t_named_by_staging is kept.
    """
    ranked = [NAMED_BY_STAGING] if NAMED_BY_STAGING in target.columns else []
    t = target.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.lit(True).alias("in_target"),
        *[F.col(c).alias("t_" + c) for c in ("full_name", "email", *_VALUES, "updated_at", *ranked)],
    )
    d = delta.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.lit(True).alias("in_delta"),
        *[F.col(c).alias("d_" + c) for c in ("full_name", "email", *_VALUES)],
    )
    j = t.join(d, "customer_id", "full_outer")
    in_target = F.coalesce(F.col("in_target"), F.lit(False))
    keeps_name = in_target
    for c in ranked:
        keeps_name = in_target & ~(F.coalesce(F.col("t_" + c), F.lit(False)) & F.col("in_delta").isNotNull())
    total = F.coalesce(
        F.col("t_total_spent_aud") + F.col("d_total_spent_aud"),
        F.col("t_total_spent_aud"),
        F.col("d_total_spent_aud"),
    ).cast(money)
    return j.select(
        "customer_id",
        in_target.alias("in_target"),
        F.coalesce(F.col("in_delta"), F.lit(False)).alias("in_delta"),
        *[F.col("t_" + c) for c in ("full_name", "email", *_VALUES, "updated_at", *ranked)],
        F.when(keeps_name, F.col("t_full_name")).otherwise(F.col("d_full_name")).alias("full_name"),
        F.when(keeps_name, F.col("t_email")).otherwise(F.col("d_email")).alias("email"),
        total.alias("total_spent_aud"),
        F.least("t_first_purchase_date", "d_first_purchase_date").alias("first_purchase_date"),
        F.greatest("t_last_purchase_date", "d_last_purchase_date").alias("last_purchase_date"),
    )


def changed_against(prefix: str = "t_") -> Column:
    """True when the merged total or either date differs from the `prefix` side, NULL-safe."""
    diff = F.lit(False)
    for c in _VALUES:
        diff = diff | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return diff


def merge_summary(target: DataFrame, delta: DataFrame, at=None) -> DataFrame:
    """Merge a folded delta (one row per customer) into the summary `target`.

    `updated_at` is `at` (default: the current time) for inserted rows and rows
    whose total or dates changed, and the target's value otherwise.
    """
    m = merged_rows(target, delta)
    stamp = F.when(~F.col("in_target") | changed_against(), _stamp(at)).otherwise(
        F.col("t_updated_at")
    )
    return m.withColumn("updated_at", stamp).select(*SUMMARY_COLUMNS)


def merge_stored(target: DataFrame, delta: DataFrame, at, staging: bool = False) -> DataFrame:
    """`merge_summary` for a target that says which names came from staging, with money wide enough for any sum.

    With `staging`, the delta comes from staging: its names are for customers without others.
    """
    m = merged_rows(target, delta, WIDE_MONEY)
    stamp = F.when(~F.col("in_target") | changed_against(), _stamp(at)).otherwise(F.col("t_updated_at"))
    was = F.coalesce("t_" + NAMED_BY_STAGING, F.lit(False))
    named = (was | ~F.col("in_target")) if staging else (was & ~F.col("in_delta"))
    return m.withColumn("updated_at", stamp).select(*SUMMARY_COLUMNS, named.alias(NAMED_BY_STAGING))


def change_report(target: DataFrame, delta: DataFrame) -> DataFrame:
    """For every customer in the delta: inserted, updated or unchanged, with totals."""
    m = merged_rows(target, delta).where(F.col("in_delta"))
    change = (
        F.when(~F.col("in_target"), F.lit("inserted"))
        .when(changed_against(), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return m.select(
        "customer_id",
        change.alias("change"),
        F.col("t_total_spent_aud").alias("total_before"),
        F.col("total_spent_aud").alias("total_after"),
    )


def restamp(new: DataFrame, previous: DataFrame, at=None) -> DataFrame:
    """Carry `updated_at` over from `previous` for rows whose values did not change.

    Rows that are new, or whose total or dates differ from `previous`, get `at`.
    """
    p = previous.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        *[F.col(c).alias("p_" + c) for c in (*_VALUES, "updated_at")],
        F.lit(True).alias("_seen"),
    )
    j = new.drop("updated_at").join(p, "customer_id", "left")
    same = F.coalesce(F.col("_seen"), F.lit(False)) & ~changed_against("p_")
    return j.withColumn(
        "updated_at", F.when(same, F.col("p_updated_at")).otherwise(_stamp(at))
    ).select(*new.columns)
