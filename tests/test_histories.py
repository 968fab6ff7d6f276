"""What changed over time: identities, months, cohorts, versions and staged days.

The purchases and customers are made up for the test.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from reference import plan_text

from spendlake.plans import spend, summary
from spendlake.plans.jobs import append_gold_day, compare_versions
from spendlake.plans.load import load
from spendlake.schemas import LANDED_FILES, PURCHASE_LINES, STAGING, SUMMARY
from spendlake.sources.lake import LakePaths

HEADER = "customer_id,first_name,last_name,email,purchase_id,purchase_date,amount,currency"
# Drops by ingestion day.
DROPS = {
    dt.date(2024, 1, 31): ["1,Ana,Ito,a@x.test,1,2024-01-01,10.00,USD", "1,Ana,Ito,a@x.test,1,2023-12-31,10.00,USD"],
    dt.date(2024, 2, 1): ["1,Ana,Vo,a@x.test,2,2024-01-20,2.00,USD", "1,Ana,Ito,a@x.test,2,2024-01-19,2.00,USD", "2,Bo,Ng,,3,2024-02-01,4.00,USD"],
    dt.date(2024, 2, 2): ["1,Ana,Vo,a@x.test,4,2024-02-02,1.00,USD", "2,Bo,Ng,,5,2024-02-02,-4.00,USD", "2,Bo,Ng,,6,2024-02-02,4.00,USD"],
    dt.date(2024, 3, 1): ["1,Ana,Ito,a@x.test,7,2023-12-30,6.00,USD", "1,Ana,Ito,a@x.test,8,2024-03-01,-6.00,USD"],
}


def delivered(spark, days):
    notices = [(n, "b", f"datalake/bronze/{d:%Y/%m/%d}/a.csv", "ObjectCreated:Put", dt.datetime(2024, 4, 1)) for n, d in enumerate(DROPS) if d in days]
    lines = [(n, i, text) for n, body in enumerate(DROPS.values()) for i, text in enumerate([HEADER, *body], 1)]
    return spark.createDataFrame(notices, LANDED_FILES), spark.createDataFrame(lines, PURCHASE_LINES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The drops as landing tables, beside a summary that knew customer 2 since 2023."""
    folder = str(tmp_path_factory.mktemp("tables"))
    notices, lines = delivered(spark, DROPS)
    day = dt.date(2023, 5, 5)
    known = [(2, "Bo Ng", None, Decimal("1.00"), day, day, dt.datetime(2023, 6, 1)), (3, "Cy Oh", None, None, None, None, dt.datetime(2023, 6, 1))]
    for name, table in (("landed_files", notices), ("purchase_lines", lines), ("summary_snapshot", spark.createDataFrame(known, SUMMARY))):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df):
    return {tuple(r) for r in df.collect()}


def day(month, number, year=2024):
    return dt.date(year, month, number)


def test_an_identity_that_returns_opens_a_new_period(spark, tables):
    assert found(spend.customer_identity_history(spark, tables)) == {
        (1, "Ana Ito", "a@x.test", day(1, 31), day(2, 1)),
        (1, "Ana Vo", "a@x.test", day(2, 1), day(3, 1)),
        (1, "Ana Ito", "a@x.test", day(3, 1), None),
        (2, "Bo Ng", None, day(2, 1), None),
    }


def test_months_are_restated_by_later_drops(spark, tables):
    aud = lambda *values: tuple(Decimal(v) for v in values)
    assert found(spend.monthly_spend_restatements(spark, tables)) == {
        (day(12, 1, 2023), day(1, 1), 1, *aud("15", "15")),
        (day(12, 1, 2023), day(3, 1), 1, *aud("9", "24")),
        (day(1, 1), day(1, 1), 1, *aud("15", "15")),
        (day(1, 1), day(2, 1), 2, *aud("6", "21")),
        (day(2, 1), day(2, 1), 4, *aud("7.5", "7.5")),
        (day(3, 1), day(3, 1), 1, *aud("-9", "-9")),
    }


def test_exactly_thirty_days_are_not_late(spark, tables):
    assert found(spend.late_purchase_share_per_day(spark, tables)) == {
        (day(1, 31), 0.5, 0.5),
        (day(2, 1), 0.0, 0.0),
        (day(2, 2), 0.0, 0.0),
        (day(3, 1), 0.5, None),
    }


def test_cohorts_count_history_before_the_drops(spark, tables):
    assert found(summary.cohort_retention_by_month(spark, tables)) == {
        (day(12, 1, 2023), day(12, 1, 2023), 1, 1, 1.0),
        (day(12, 1, 2023), day(1, 1), 1, 1, 1.0),
        (day(12, 1, 2023), day(2, 1), 1, 1, 1.0),
        (day(12, 1, 2023), day(3, 1), 1, 1, 1.0),
        (day(5, 1, 2023), day(2, 1), 1, 1, 1.0),
    }


def test_versions_are_compared_without_moving_them(spark, scratch):
    first = load(spark, scratch, *delivered(spark, [day(1, 31)])).version
    second = load(spark, scratch, *delivered(spark, [day(2, 1)])).version
    ana = ("Ana Ito", "a@x.test")
    before, after = (*ana, Decimal("30.00"), day(12, 31, 2023), day(1, 1)), (*ana, Decimal("36.00"), day(12, 31, 2023), day(1, 20))
    new = ("Bo Ng", None, Decimal("6.00"), day(2, 1), day(2, 1))
    none = (None,) * 5
    assert found(compare_versions(spark, scratch, first, second)) == {(1, "updated", *before, *after), (2, "inserted", *none, *new)}
    assert found(compare_versions(spark, scratch, second, first)) == {(1, "updated", *after, *before), (2, "removed", *new, *none)}
    assert compare_versions(spark, scratch, second, second).count() == 0
    plan = plan_text(compare_versions(spark, scratch, first, second), "simple")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="never published"):
        compare_versions(spark, scratch, first, 99)


def test_a_gold_day_is_staged_once(spark, scratch):
    load(spark, scratch, *delivered(spark, DROPS), through="gold")
    waiting = [(None, "X", None, None, None, None, dt.datetime(2024, 7, 1))] * 2
    spark.createDataFrame(waiting, STAGING).selectExpr("*", "'waiting' AS batch").write.partitionBy("batch").parquet(LakePaths(scratch).staging)
    at = dt.datetime(2024, 7, 2)
    bought = day(2, 2)
    added = [(1, "Ana Vo", "a@x.test", Decimal("1.50"), bought, bought, at), (2, "Bo Ng", None, Decimal("0.00"), bought, bought, at)]
    for _ in range(2):
        assert Counter(map(tuple, append_gold_day(spark, scratch, bought, at=at).collect())) == Counter(waiting + added)
    replaced = append_gold_day(spark, scratch, bought, "overwrite", at)
    assert Counter(map(tuple, replaced.collect())) == Counter(added)
