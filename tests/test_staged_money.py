"""Money merged from staging survives corrections, failed loads and their repair."""

import datetime as dt
import os
from decimal import Decimal

import pytest

import spendlake.plans.load as load_module
from spendlake.plans.jobs import merge_staging
from spendlake.plans.load import UnfitMoney, current_gold, current_silver, load, withdraw
from spendlake.schemas import LANDED_FILES, PURCHASE_LINES, STAGING
from spendlake.sources.lake import latest_version, read_summary

KEY = "datalake/bronze/2024/03/05/a.csv"


@pytest.fixture
def lake(spark, scratch):
    """A lake under `scratch` and a function that delivers object versions to it."""
    notices, lines = [], []

    def deliver(file_id, rows, key=KEY, **options):
        if rows is not None:
            notices.append((file_id, "b", key, "ObjectCreated:Put", dt.datetime(2024, 3, 6) + dt.timedelta(hours=file_id)))
            lines.append((file_id, 1, "header"))
            lines.extend((file_id, n + 2, f"{c},A,B,{c}@x.test,{n},2024-03-05,{amount},USD") for n, (c, amount) in enumerate(rows))
        return load(spark, scratch, spark.createDataFrame(notices, LANDED_FILES), spark.createDataFrame(lines, PURCHASE_LINES), **options)

    return deliver


def totals(spark, root):
    return {r.customer_id: float(r.total_spent_aud) for r in read_summary(spark, root).collect()}


def staged(spark, customer, total, name="A B", hour=0):
    day = dt.date(2024, 7, 1)
    return spark.createDataFrame([(customer, name, "s", Decimal(total), day, day, dt.datetime(2024, 7, 2, hour))], STAGING)


def failing(monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(load_module, "append_log", stop)


def test_a_correction_keeps_staged_money(spark, scratch, lake):
    lake(1, [(1, 10), (1, 5)])
    merge_staging(spark, scratch, staged(spark, 1, "100.00"))
    assert totals(spark, scratch) == {1: 122.5}
    lake(2, [(1, 5)])
    assert totals(spark, scratch) == {1: 107.5}


def test_a_failed_correction_is_repaired_after_a_staging_merge(spark, scratch, lake, monkeypatch):
    lake(1, [(1, 15), (2, 20)])
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        failing(m)
        lake(2, [(1, 5)])
    merge_staging(spark, scratch, staged(spark, 3, "1.00"))
    lake(None, None)
    assert totals(spark, scratch) == {1: 7.5, 3: 1.0}


def test_gold_never_stays_ahead_of_the_published_version(spark, scratch, lake, monkeypatch):
    lake(1, [(1, 10)])
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        failing(m)
        lake(2, [(1, 89)], key="datalake/bronze/2024/03/06/b.csv")
    lake(None, None, file_ids=[1])
    assert [float(r.total_spent_aud) for r in current_gold(spark, scratch).collect()] == [15.0]
    assert totals(spark, scratch) == {1: 15.0}


def test_money_that_does_not_fit_is_reported_and_not_published(spark, scratch, lake):
    lake(1, [(1, 10), (2, 10)])
    most = "9999999999999999.99"
    with pytest.raises(ValueError, match="do not fit"):
        merge_staging(spark, scratch, staged(spark, 1, most).union(staged(spark, 2, "1.00")))
    with pytest.raises(ValueError, match="do not fit"):  # a new customer, too large by two rows together
        merge_staging(spark, scratch, staged(spark, 3, most).union(staged(spark, 3, "0.01")))
    assert totals(spark, scratch) == {1: 15.0, 2: 15.0}
    found = spark.read.parquet(f"{scratch}/reports/*/violations").collect()
    assert sorted(tuple(r) for r in found) == [(1, "money_too_large"), (3, "money_too_large")]


@pytest.mark.parametrize("through", ["silver", "gold"])
def test_a_load_may_stop_early_and_the_next_one_builds_the_rest(spark, scratch, lake, through):
    lake(1, [(1, 10)], through=through)
    assert current_silver(spark, scratch).count() == 1
    assert current_gold(spark, scratch).count() == (through == "gold")
    assert not os.path.exists(f"{scratch}/summary")
    lake(None, None)
    assert totals(spark, scratch) == {1: 15.0}
    assert current_gold(spark, scratch).count() == 1


def rows(spark, root):
    return {r.customer_id: (r.full_name, r.email, float(r.total_spent_aud)) for r in read_summary(spark, root).collect()}


@pytest.mark.parametrize("order", ["LMNO", "MLNO", "MNLO", "NMOL", "OLNM", "LONM"])
def test_any_order_of_loads_and_merges_gives_the_same_summary(spark, scratch, lake, order):
    steps = {
        "L": lambda: lake(1, [(1, 10), (2, 20)]),
        "O": lambda: lake(2, [(4, 40)], key="datalake/bronze/2024/03/06/b.csv"),
        "M": lambda: merge_staging(spark, scratch, staged(spark, 2, "5.00", "Late").union(staged(spark, 3, "1.00", "Late", 9)).union(staged(spark, 4, "1.00"))),
        "N": lambda: merge_staging(spark, scratch, staged(spark, 3, "2.00", "Early")),
    }
    for step in order:
        steps[step]()
    assert rows(spark, scratch) == {
        1: ("A B", "1@x.test", 15.0),
        2: ("A B", "2@x.test", 35.0),
        3: ("Early", "s", 3.0),
        4: ("A B", "4@x.test", 61.0),
    }


def test_a_withdrawn_object_stays_out(spark, scratch, lake):
    lake(1, [(1, 10), (2, 20)])
    lake(2, [(1, 5)], key="datalake/bronze/2024/03/05/b.csv")
    merge_staging(spark, scratch, staged(spark, 3, "1.00"))
    lake(3, [(1, 11), (2, 20)])  # a correction of the first
    until = dt.datetime(2024, 3, 7)
    assert withdraw(spark, scratch, [KEY, "datalake/bronze/2024/03/05/never.csv"], until=until).days == [dt.date(2024, 3, 5)]
    assert totals(spark, scratch) == {1: 7.5, 3: 1.0}
    version = latest_version(spark, scratch).version
    assert withdraw(spark, scratch, [KEY]).version == version
    assert lake(None, None).files_loaded == 0
    lake(4, [(9, 9)], key="datalake/bronze/2024/03/05/never.csv")  # stored before the withdrawal
    assert totals(spark, scratch) == {1: 7.5, 3: 1.0}
    assert current_silver(spark, scratch).count() == 1
    lake(40, [(2, 2)])  # delivered anew
    assert totals(spark, scratch) == {1: 7.5, 2: 3.0, 3: 1.0}


@pytest.mark.parametrize("amount", ["1e17", "1e33"])
def test_amounts_beyond_money_are_reported_and_the_file_can_be_withdrawn(spark, scratch, lake, amount):
    lake(1, [(1, 10)])
    with pytest.raises(UnfitMoney):
        lake(2, [(2, amount), (3, 1)], key="datalake/bronze/2024/03/06/b.csv")
    assert totals(spark, scratch) == {1: 15.0}
    found = spark.read.parquet(f"{scratch}/reports/*/violations").collect()
    assert [tuple(r) for r in found] == [(2, "money_too_large")]
    withdraw(spark, scratch, ["datalake/bronze/2024/03/06/b.csv"])
    assert lake(None, None).files_loaded == 0
    assert totals(spark, scratch) == {1: 15.0}
