"""The additive upsert and the staging fold, on hand-built cases."""

import datetime as dt
from decimal import Decimal

import pytest

from spendlake.operators.merge import change_report, merge_summary, restamp
from spendlake.operators.rollup import fold_staging
from spendlake.schemas import STAGING, SUMMARY

D = lambda m, d: dt.date(2024, m, d)
OLD = dt.datetime(2024, 1, 31, 0, 0)
NOW = dt.datetime(2024, 2, 10, 9, 30)
LOAD = dt.datetime(2024, 2, 9, 0, 0)

TARGET = [
    (1, "Ana Ito", "a@x.test", Decimal("100.00"), D(1, 10), D(1, 20), OLD),
    (2, "Bo Ng", "b@x.test", Decimal("50.00"), D(1, 5), D(1, 5), OLD),
    (3, "Cy Oh", "c@x.test", Decimal("30.00"), D(1, 1), D(1, 2), OLD),
    (6, "Fa Su", "f@x.test", Decimal("10.00"), D(1, 3), D(1, 3), OLD),
    (7, None, None, Decimal("1.00"), D(1, 3), D(1, 3), OLD),
]
STAGED = [
    (1, "Ana Roy", "a2@x.test", Decimal("25.50"), D(1, 2), D(1, 15), LOAD),
    (3, "Cy Oh", "c@x.test", None, None, None, LOAD),
    (4, "Di Zu", "d2@x.test", Decimal("5.00"), D(2, 3), D(2, 3), LOAD),
    (4, "Di Po", "d@x.test", Decimal("10.00"), D(2, 1), D(2, 1), LOAD),
    (5, "Ed Ra", "e@x.test", Decimal("-5.00"), D(2, 2), D(2, 2), LOAD),
    (6, "Fa Su", "f@x.test", Decimal("0.00"), D(1, 3), D(1, 3), LOAD),
    (7, "Gi Tu", "g@x.test", Decimal("2.00"), D(1, 4), D(1, 4), LOAD),
    (None, "No Key", "n@x.test", Decimal("9.00"), D(1, 4), D(1, 4), LOAD),
]


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(TARGET, SUMMARY), spark.createDataFrame(STAGED, STAGING)


def test_fold_staging(frames):
    _, staged = frames
    out = {r.customer_id: r for r in fold_staging(staged).collect()}
    assert None not in out
    assert out[4].full_name == "Di Po"  # earliest first_purchase_date within the load
    assert out[4].total_spent_aud == Decimal("15.00") and out[4].staged_rows == 2
    assert (out[4].first_purchase_date, out[4].last_purchase_date) == (D(2, 1), D(2, 3))
    assert out[3].total_spent_aud is None and out[3].first_purchase_date is None


def test_merge_cases(frames):
    target, staged = frames
    delta = fold_staging(staged).drop("staged_rows")
    out = {r.customer_id: r for r in merge_summary(target, delta, NOW).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7]
    a = out[1]
    assert (a.full_name, a.email, a.total_spent_aud) == ("Ana Ito", "a@x.test", Decimal("125.50"))
    assert (a.first_purchase_date, a.last_purchase_date, a.updated_at) == (D(1, 2), D(1, 20), NOW)
    assert tuple(out[2]) == TARGET[1]
    assert tuple(out[3]) == TARGET[2]  # a NULL delta erases nothing
    assert (out[4].full_name, out[4].total_spent_aud, out[4].updated_at) == ("Di Po", Decimal("15.00"), NOW)
    assert (out[5].total_spent_aud, out[5].updated_at) == (Decimal("-5.00"), NOW)
    assert tuple(out[6]) == TARGET[3]  # no net change keeps the old stamp
    assert (out[7].full_name, out[7].email) == (None, None)  # kept even when NULL
    assert out[7].total_spent_aud == Decimal("3.00") and out[7].updated_at == NOW


def test_change_report(frames):
    target, staged = frames
    delta = fold_staging(staged).drop("staged_rows")
    out = {r.customer_id: (r.change, r.total_before, r.total_after) for r in change_report(target, delta).collect()}
    assert out[1] == ("updated", Decimal("100.00"), Decimal("125.50"))
    assert out[3] == ("unchanged", Decimal("30.00"), Decimal("30.00"))
    assert out[4] == ("inserted", None, Decimal("15.00"))
    assert out[6] == ("unchanged", Decimal("10.00"), Decimal("10.00"))
    assert 2 not in out


def test_restamp_keeps_unchanged_rows(frames, spark):
    target, _ = frames
    new = spark.createDataFrame(
        [(1, "Ana Ito", "a@x.test", Decimal("100.00"), D(1, 10), D(1, 20), NOW),
         (2, "Bo Ng", "b@x.test", Decimal("51.00"), D(1, 5), D(1, 5), NOW),
         (9, "Zed", None, Decimal("1.00"), None, None, NOW)],
        SUMMARY,
    )
    later = dt.datetime(2024, 3, 1)
    out = {r.customer_id: r.updated_at for r in restamp(new, target, later).collect()}
    assert out == {1: OLD, 2: later, 9: later}
