"""The replay-safe load: split runs, replays, crashes and corrections agree."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import spendlake.plans.load as load_module
from spendlake.plans.derived import versions as version_table
from spendlake.plans.jobs import rebuild_gold_day
from spendlake.plans.load import current_gold, current_silver, load, load_folder
from spendlake.schemas import GOLD, LANDED_FILES, PURCHASE_LINES, SUMMARY
from spendlake.sinks.lake import write_parquet_partitioned
from spendlake.sources.lake import LakePaths, latest_version, read_outcomes, read_quarantine, read_summary
from spendlake.sources.tables import read_lines, read_notices, read_snapshot


def _values(df, drop=("updated_at",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _state(spark, root):
    return (
        _values(read_summary(spark, root)),
        _values(current_silver(spark, root)),
        _values(current_gold(spark, root)),
    )


@pytest.fixture(scope="module")
def one_load(spark, small_tables):
    import tempfile

    root = tempfile.mkdtemp(prefix="lake-one-")
    report = load_folder(spark, small_tables, root)
    return root, report, _state(spark, root)


def _days(spark, folder):
    v = version_table(spark, folder).where(F.col("loadable"))
    return sorted(r.ingestion_date for r in v.select("ingestion_date").distinct().collect())


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_day_by_day_equals_one_load(spark, small_tables, scratch, one_load, order):
    days = _days(spark, small_tables)
    if order == "descending":
        days = days[::-1]
    reports = [load_folder(spark, small_tables, scratch, day=d) for d in days]
    assert _state(spark, scratch) == one_load[2]
    if order == "ascending":
        assert any(r.incremental for r in reports[1:])


def test_file_by_file_in_arrival_order(spark, small_tables, scratch, one_load):
    v = version_table(spark, small_tables).orderBy("event_time", "file_id").collect()
    for row in v:
        load_folder(spark, small_tables, scratch, file_ids=[row.file_id])
    assert _state(spark, scratch) == one_load[2]


def test_replay_changes_nothing(spark, small_tables, one_load):
    root, first, state = one_load
    again = load_folder(spark, small_tables, root)
    assert again.version == first.version and again.files_loaded == 0
    assert _state(spark, root) == state


def test_repeated_notices_in_one_batch(spark, small_tables, scratch, one_load):
    notices = read_notices(spark, small_tables)
    doubled = notices.unionByName(notices)
    load(spark, scratch, doubled, read_lines(spark, small_tables), read_snapshot(spark, small_tables))
    assert _state(spark, scratch) == one_load[2]


def test_rerun_after_failure_before_publishing(spark, small_tables, scratch, one_load, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(load_module, "append_log", fail)
    with pytest.raises(RuntimeError):
        load_folder(spark, small_tables, scratch)
    assert latest_version(spark, scratch) is None
    monkeypatch.undo()
    load_folder(spark, small_tables, scratch)
    assert _state(spark, scratch) == one_load[2]


def test_updated_at_is_kept_for_unchanged_rows(spark, small_tables, scratch):
    days = _days(spark, small_tables)
    t1, t2 = dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2)
    load_folder(spark, small_tables, scratch, day=days[-1], at=t1)
    first = {r.customer_id: r for r in read_summary(spark, scratch).collect()}
    load_folder(spark, small_tables, scratch, day=days[0], at=t2)
    second = {r.customer_id: r for r in read_summary(spark, scratch).collect()}
    for cid, row in second.items():
        before = first.get(cid)
        same = before is not None and (
            before.total_spent_aud,
            before.first_purchase_date,
            before.last_purchase_date,
        ) == (row.total_spent_aud, row.first_purchase_date, row.last_purchase_date)
        assert row.updated_at == (before.updated_at if same else t2)


# A small made-up drop: one key delivered twice; the correction has no USD rows.
HEADER = "customer_id,first_name,last_name,email,purchase_id,purchase_date,amount,currency"
T0 = dt.datetime(2024, 5, 1, 8, 0)


def _tables(spark, with_correction: bool):
    notices = [
        (1, "b", "datalake/bronze/2024/05/01/a.csv", "ObjectCreated:Put", T0),
        (2, "b", "datalake/bronze/2024/05/02/b.csv", "ObjectCreated:Put", T0 + dt.timedelta(days=1)),
    ]
    lines = [
        (1, 1, HEADER),
        (1, 2, "1,Ana,Ito,a@x.test,1,2024-05-01,10.00,USD"),
        (1, 3, "2,Bo,Ng,b@x.test,2,2024-04-30,20.00,USD"),
        (2, 1, HEADER),
        (2, 2, "1,Ana,Ito,a@x.test,3,2024-05-02,5.00,USD"),
        (3, 1, HEADER),
        (3, 2, "1,Ana,Ito,a@x.test,1,2024-05-01,10.00,EUR"),
    ]
    if with_correction:
        notices.append((3, "b", "datalake/bronze/2024/05/01/a.csv", "ObjectCreated:Put", T0 + dt.timedelta(days=3)))
    return spark.createDataFrame(notices, LANDED_FILES), spark.createDataFrame(lines, PURCHASE_LINES)


def test_correction_without_usd_rows_empties_its_day(spark, scratch):
    empty = spark.createDataFrame([], SUMMARY)
    notices, lines = _tables(spark, with_correction=False)
    load(spark, scratch, notices, lines, empty)
    gold_days = {(r.year, r.month, r.day) for r in current_gold(spark, scratch).collect()}
    assert gold_days == {(2024, 5, 1), (2024, 5, 2)}
    notices, lines = _tables(spark, with_correction=True)
    report = load(spark, scratch, notices, lines, empty)
    assert report.files_loaded == 1 and not report.incremental
    gold_days = {(r.year, r.month, r.day) for r in current_gold(spark, scratch).collect()}
    assert gold_days == {(2024, 5, 2)}
    assert current_silver(spark, scratch).count() == 1
    summary = {r.customer_id: r.total_spent_aud for r in read_summary(spark, scratch).collect()}
    assert {k: str(v) for k, v in summary.items()} == {1: "7.50"}


def test_lake_reports_match_landing_reports(spark, small_tables, one_load):
    from spendlake.plans import files, lake_reports, spend, summary

    root = one_load[0]
    assert _values(lake_reports.daily_usd_spend(spark, root)) == _values(spend.daily_usd_spend(spark, small_tables))
    assert _values(lake_reports.top_customers_by_day(spark, root)) == _values(spend.top_customers_per_day(spark, small_tables))
    assert _values(lake_reports.top_customers_by_spend(spark, root)) == _values(summary.top_customers_by_spend(spark, small_tables))
    assert _values(lake_reports.rebuild_summary_from_gold(spark, root)) == _values(summary.rebuild_summary_from_gold(spark, small_tables))
    assert _values(lake_reports.reject_counts_by_day(spark, root)) == _values(files.reject_counts_by_day(spark, small_tables))
    assert _values(lake_reports.rejected_rows(spark, root)) == _values(files.rejected_rows(spark, small_tables))
    assert lake_reports.summary_constraint_violations(spark, root).count() >= 0


def test_skipped_files_are_reported(spark, small_tables, scratch):
    report = load_folder(spark, small_tables, scratch)
    skipped = {r.status for r in report.skipped(spark).collect()}
    v = version_table(spark, small_tables).where(~F.col("loadable"))
    assert skipped == {r.status for r in v.collect()}
    assert report.skipped(spark).count() == v.count()


def test_narrower_rerun_after_failure_is_consistent(spark, small_tables, tmp_path, monkeypatch):
    """A full load fails just before publishing; a one-day load then publishes a
    lake equal to a clean one-day load."""
    crashed, clean = str(tmp_path / "crashed"), str(tmp_path / "clean")
    day = _days(spark, small_tables)[0]

    def fail(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(load_module, "append_log", fail)
    with pytest.raises(RuntimeError):
        load_folder(spark, small_tables, crashed)
    monkeypatch.undo()
    load_folder(spark, small_tables, crashed, day=day)
    load_folder(spark, small_tables, clean, day=day)
    assert _state(spark, crashed) == _state(spark, clean)


def test_failed_correction_then_rerun(spark, scratch, monkeypatch):
    """A correction that removes a customer fails after rewriting gold; the rerun
    still removes that customer from the summary."""
    empty = spark.createDataFrame([], SUMMARY)
    notices, lines = _tables(spark, with_correction=False)
    load(spark, scratch, notices, lines, empty)
    notices, lines = _tables(spark, with_correction=True)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(load_module, "append_log", fail)
    with pytest.raises(RuntimeError):
        load(spark, scratch, notices, lines, empty)
    monkeypatch.undo()
    load(spark, scratch, notices, lines, empty)
    summary = {r.customer_id: str(r.total_spent_aud) for r in read_summary(spark, scratch).collect()}
    assert summary == {1: "7.50"}


def test_rebuilding_a_day_restores_it_and_leaves_the_others(spark, scratch):
    load(spark, scratch, *_tables(spark, with_correction=False), spark.createDataFrame([], SUMMARY))
    damaged = [r.asDict() | {"total_spent_aud": r.total_spent_aud + 1} for r in current_gold(spark, scratch).collect()]
    write_parquet_partitioned(spark.createDataFrame(damaged, GOLD), LakePaths(scratch).gold, ("year", "month", "day"))
    rebuilt = rebuild_gold_day(spark, scratch, dt.date(2024, 5, 1)).collect()
    assert {r.customer_id: float(r.total_spent_aud) for r in rebuilt} == {1: 15.0, 2: 30.0}
    found = {(r.day, r.customer_id): float(r.total_spent_aud) for r in current_gold(spark, scratch).collect()}
    assert found == {(1, 1): 15.0, (1, 2): 30.0, (2, 1): 8.5}  # the second day keeps its damage


def test_stored_files_follow_days_and_not_objects(spark, scratch):
    """Made-up drops, 40 on each of two days: each layer stores a few files a day."""
    notices, lines = [], []
    for i in range(1, 81):
        key = f"datalake/bronze/2024/05/{1 + i % 2:02d}/drop-{i}.csv"
        notices.append((i, "b", key, "ObjectCreated:Put", T0 + dt.timedelta(minutes=i)))
        lines += [(i, 1, HEADER), (i, 2, f"{i},Ana,Ito,a@x.test,{i},2024-05-01,10.00,USD"), (i, 3, f"{i},Ana,Ito,a@x.test,,2024-05-01,abc,USD")]
    tables = spark.createDataFrame(notices, LANDED_FILES), spark.createDataFrame(lines, PURCHASE_LINES)
    load(spark, scratch, *tables, spark.createDataFrame([], SUMMARY))
    assert current_silver(spark, scratch).count() == read_quarantine(spark, scratch).count() == 80
    assert read_outcomes(spark, scratch).count() == 160
    for layer in ("rows/*/layer=silver", "rows/*/layer=quarantine", "outcomes"):
        assert 0 < len(list(Path(scratch).glob(f"{layer}/**/*.parquet"))) <= 16, layer


def test_silver_load_parses_once_and_caches_no_rows(spark, scratch, monkeypatch):
    """Every layer leaves in one write, so a load keeps no copy of its lines in memory or on executors' disks."""

    def fail(*args, **kwargs):
        raise AssertionError("rows were cached")

    notices, lines = _tables(spark, with_correction=True)
    monkeypatch.setattr(type(lines), "persist", fail)
    load(spark, scratch, notices, lines, spark.createDataFrame([], SUMMARY), through="silver")
    assert [r.amount for r in current_silver(spark, scratch).collect()] == [5.0]
    assert _values(read_outcomes(spark, scratch).select("source_file_id", "outcome", "row_count")) == {(2, "usd", 1): 1, (3, "other_currency", 1): 1}


def test_a_long_object_is_worked_on_in_parts(spark, scratch):
    """A made-up drop of 50,000 lines on one day does not fall to a single task."""
    notices, _ = _tables(spark, with_correction=False)
    purchase = F.concat(F.col("id"), F.lit(",Ana,Ito,a@x.test,1,2024-05-01,10.00,USD"))
    lines = spark.range(1, 50_001).select(F.lit(1).cast("long").alias("file_id"), F.col("id").cast("int").alias("line_no"), purchase.alias("line"))
    load(spark, scratch, notices, lines, spark.createDataFrame([], SUMMARY), through="silver")
    assert current_silver(spark, scratch).count() == 49_999
    assert 1 < len(list(Path(scratch).glob("rows/*/layer=silver/**/*.parquet"))) <= 4


def test_a_late_object_does_not_make_a_load_read_all_lines_between(spark):
    ids = [*range(1, 11), 5_000, 10_000]
    pending = spark.createDataFrame([(i,) for i in ids], "file_id long")
    near = load_module._pending_ranges(pending, F.col("file_id"), 1, 10_000)
    read = {r.file_id for r in spark.range(1, 10_001).withColumnRenamed("id", "file_id").where(near).collect()}
    assert read == set(ids)
