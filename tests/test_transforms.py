"""Silver transforms on refunds, missing values and repeated customers."""

import datetime as dt

import pytest
from reference import plan_text

from spendlake.operators import transforms
from spendlake.operators.rollup import count_and_sum
from spendlake.schemas import BRONZE

DAY = dt.date(2023, 11, 30)


@pytest.fixture(scope="module")
def silver(spark):
    """Made-up purchases: one customer buys, returns and pays in yen; others lack a field."""
    bought = dt.date(2023, 11, 2)
    rows = [
        (77, "Mirela", "Okafor", "m@shop.test", 9001, bought, 19.99, "USD"),
        (77, "Mirela", "Okafor", "m@shop.test", 9002, bought, -19.99, "USD"),
        (77, "Mirela", "Okafor", "m@shop.test", 9003, bought, 2400.0, "JPY"),
        (12, None, "Tanaka", None, 9004, None, 0.0, "USD"),
        (None, "", "Berg", "b@shop.test", 9005, bought, None, "USD"),
        (31, "Ivo", None, "i@shop.test", 9006, bought, 8.5, None),
        (31, None, None, "i@shop.test", 9007, bought, 8.5, "usd"),
    ]
    return transforms.apply_all_transformations(spark.createDataFrame(rows, BRONZE), DAY)


def test_refunds_and_missing_amounts_convert_alike(silver):
    found = {r.purchase_id: r.amount_aud for r in silver.collect()}
    assert found == {9001: pytest.approx(29.985), 9002: pytest.approx(-29.985), 9004: 0.0, 9005: None}


def test_missing_name_parts_leave_no_separator(silver):
    assert {r.purchase_id: r.full_name for r in silver.where("purchase_id > 9003").collect()} == {9004: "Tanaka", 9005: " Berg"}


def test_every_row_carries_the_day_and_is_planned_without_a_shuffle(silver):
    parts = transforms.with_date_parts(silver).select("ingestion_date", "year", "month", "day").distinct().collect()
    assert [tuple(r) for r in parts] == [(DAY, 2023, 11, 30)]
    assert "Exchange" not in plan_text(silver)


@pytest.mark.parametrize("currency", ["JPY", " USD", "Usd"])
def test_another_currency_and_rate(spark, currency):
    df = spark.createDataFrame([(c, 3.0) for c in ("USD", "JPY", " USD", "Usd", None)], "currency string, amount double")
    kept = transforms.convert_to_aud(transforms.filter_by_currency(df, currency), 0.5).collect()
    assert [tuple(r) for r in kept] == [(currency, 3.0, 1.5)]


def test_doubles_add_up_alike_in_any_order(spark):
    values = [1e27, -1e27, 1e-13, 0.1, 0.2, 0.3, 1e300, -1e300, 0.0] * 3
    sums = {count_and_sum(spark.createDataFrame([("k", v) for v in some], "k string, v double").repartition(n), ["k"], "v").first() for n, some in ((1, values), (7, values[::-1]))}
    assert len(sums) == 1 and sums.pop() == ("k", 27, pytest.approx(1.8))
