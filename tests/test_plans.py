"""Physical plans: pruning reaches the scan, no Python runs, top-k stays partial."""

import datetime as dt

import pytest
from reference import plan_text

from spendlake.plans import files, jobs, spend, staging, summary
from spendlake.plans.load import load_folder, merged_staging, recompute_customers
from spendlake.schemas import STAGING, SUMMARY
from spendlake.sources.lake import latest_version, read_gold, read_silver, read_stored_summary

ALL = [
    files.landed_file_status,
    files.parse_purchase_lines,
    files.validate_purchase_rows,
    files.reject_counts_by_day,
    files.rows_read_per_file,
    files.rejected_rows,
    files.dropped_currency_counts,
    files.nonstandard_headers,
    files.replayed_object_keys,
    files.correction_line_diff,
    files.late_arriving_files,
    spend.daily_usd_spend,
    spend.top_customers_per_day,
    spend.new_customers_per_day,
    spend.dormant_customers,
    spend.repeated_purchase_ids,
    spend.customers_with_many_identities,
    spend.purchase_lag_histogram,
    spend.approx_distinct_customers_per_day,
    spend.approx_purchase_amount_quantiles,
    summary.rebuild_summary_from_gold,
    summary.top_customers_by_spend,
    summary.summary_change_history,
    summary.naive_append_drift,
    summary.approx_spend_quantiles,
    staging.fold_staging_by_customer,
    staging.repeated_staging_loads,
    staging.merge_change_report,
]


@pytest.mark.parametrize("query", ALL, ids=[q.__name__ for q in ALL])
def test_no_python_in_plan(spark, small_tables, query):
    plan = plan_text(query(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_line_scan_prunes_and_pushes(spark, small_tables):
    plan = plan_text(spend.daily_usd_spend(spark, small_tables))
    assert "PushedFilters: [IsNotNull(line), Or(IsNull(line_no),GreaterThan(line_no,1))" in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_is_partial(spark, small_tables):
    plan = plan_text(summary.top_customers_by_spend(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_top_per_day_limits_before_shuffle(spark, small_tables):
    plan = plan_text(spend.top_customers_per_day(spark, small_tables))
    assert "WindowGroupLimit" in plan


def test_day_reads_are_partition_pruned(spark, small_tables, scratch):
    load_folder(spark, small_tables, scratch)
    day = dt.date(2024, 1, 2)
    gold_plan = plan_text(read_gold(spark, scratch, [day]))
    assert "PartitionFilters: [" in gold_plan and "make_date(year" in gold_plan.split("PartitionFilters: [", 1)[1]
    silver_plan = plan_text(read_silver(spark, scratch, days=[day]))
    assert "PartitionFilters: [isnotnull(ingestion_date" in silver_plan
    assert "dynamicpruning" in silver_plan.lower()


def test_merge_reads_the_bucketed_summary_in_place(spark, small_tables, scratch):
    from spendlake.operators.merge import merge_summary
    from spendlake.operators.rollup import fold_gold
    from spendlake.sources.lake import read_summary

    load_folder(spark, small_tables, scratch)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_summary(
            read_summary(spark, scratch), fold_gold(read_gold(spark, scratch)), dt.datetime(2030, 1, 1)
        )
        plan = plan_text(merged, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "SelectedBucketsCount: 16 out of 16" in plan  # the summary is read by bucket
    into_buckets = [
        line for line in plan.splitlines() if "Exchange hashpartitioning(customer_id" in line and ", 16)" in line
    ]
    assert len(into_buckets) == 1  # only the delta is shuffled to match the buckets


def test_one_gold_day_goes_to_the_staging_table(spark, scratch, small_tables, monkeypatch):
    load_folder(spark, small_tables, scratch, through="gold")
    day = read_gold(spark, scratch).agg({"ingestion_date": "max"}).first()[0]
    sent = []
    monkeypatch.setattr(jobs, "write_table", lambda df, url, table, mode, properties: sent.append((df.count(), df.columns, table, mode)))
    jobs.stage_gold_day(spark, scratch, day, "jdbc:none", "staging", "append")
    assert sent == [(read_gold(spark, scratch, [day]).count(), STAGING.fieldNames(), "staging", "append")]


def test_recomputed_customers_shuffle_gold_once(spark, small_tables, scratch):
    load_folder(spark, small_tables, scratch)
    version, affected = latest_version(spark, scratch), read_gold(spark, scratch, [dt.date(2024, 1, 2)]).select("customer_id")
    baseline = spark.read.schema(SUMMARY).parquet(version.baseline_path)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summary = recompute_customers(
            spark, scratch, baseline, read_stored_summary(spark, scratch, version), merged_staging(spark, version), affected, dt.datetime(2030, 1, 1)
        )
        plan = plan_text(summary, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    lines = [line.lstrip(" :+-") for line in plan.splitlines()]
    partial = [i for i, line in enumerate(lines) if "partial_sum(total_spent_aud" in line or "partial_min(first_purchase_date" in line]
    assert partial and not any(lines[i - 1].startswith("Exchange") for i in partial)


def test_gold_is_written_without_a_cache(spark, small_tables, scratch, monkeypatch):
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df.columns) or df)
    load_folder(spark, small_tables, scratch, through="gold")
    assert read_gold(spark, scratch).count() > 0 and not cached
