"""Every exact report against its reference SQL, on the small and the odd tables."""

import pytest
from reference import assert_same

from spendlake.plans import files, jobs, spend, staging, summary

CASES = [
    (files.landed_file_status, files.LANDED_FILE_STATUS_SQL),
    (files.parse_purchase_lines, files.PARSE_PURCHASE_LINES_SQL),
    (files.validate_purchase_rows, files.VALIDATE_PURCHASE_ROWS_SQL),
    (files.reject_counts_by_day, files.REJECT_COUNTS_BY_DAY_SQL),
    (files.rows_read_per_file, files.ROWS_READ_PER_FILE_SQL),
    (files.reject_reasons_by_file, files.REJECT_REASONS_BY_FILE_SQL),
    (files.rejected_rows, files.REJECTED_PURCHASE_ROWS_SQL),
    (files.dropped_currency_counts, files.DROPPED_CURRENCY_COUNTS_SQL),
    (files.nonstandard_headers, files.NONSTANDARD_HEADERS_SQL),
    (files.replayed_object_keys, files.REPLAYED_OBJECT_KEYS_SQL),
    (files.correction_line_diff, files.CORRECTION_LINE_DIFF_SQL),
    (files.late_arriving_files, files.LATE_ARRIVING_FILES_SQL),
    (spend.daily_usd_spend, spend.DAILY_USD_SPEND_SQL),
    (spend.top_customers_per_day, spend.TOP_CUSTOMERS_PER_DAY_SQL),
    (spend.new_customers_per_day, spend.NEW_CUSTOMERS_PER_DAY_SQL),
    (spend.dormant_customers, spend.DORMANT_CUSTOMERS_SQL),
    (spend.repeated_purchase_ids, spend.REPEATED_PURCHASE_IDS_SQL),
    (spend.customers_with_many_identities, spend.CUSTOMERS_WITH_MANY_IDENTITIES_SQL),
    (spend.purchase_lag_histogram, spend.PURCHASE_LAG_HISTOGRAM_SQL),
    (spend.late_purchase_share_per_day, spend.LATE_PURCHASE_SHARE_PER_DAY_SQL),
    (spend.monthly_spend_restatements, spend.MONTHLY_SPEND_RESTATEMENTS_SQL),
    (spend.customer_identity_history, spend.CUSTOMER_IDENTITY_HISTORY_SQL),
    (summary.cohort_retention_by_month, summary.COHORT_RETENTION_BY_MONTH_SQL),
    (summary.rebuild_summary_from_gold, summary.REBUILD_SUMMARY_FROM_GOLD_SQL),
    (summary.loaded_summary, summary.LOADED_SUMMARY_SQL),
    (summary.top_customers_by_spend, summary.TOP_CUSTOMERS_BY_SPEND_SQL),
    (summary.top_customers_in_snapshot, summary.TOP_CUSTOMERS_IN_SNAPSHOT_SQL),
    (summary.check_summary_constraints, summary.CHECK_SUMMARY_CONSTRAINTS_SQL),
    (summary.summary_change_history, summary.SUMMARY_CHANGE_HISTORY_SQL),
    (summary.naive_append_drift, summary.NAIVE_APPEND_DRIFT_SQL),
    (staging.check_staging_rows, staging.CHECK_STAGING_ROWS_SQL),
    (staging.fold_staging_by_customer, staging.FOLD_STAGING_BY_CUSTOMER_SQL),
    (staging.merge_staging_into_summary, staging.MERGE_STAGING_INTO_SUMMARY_SQL),
    (staging.merge_change_report, staging.MERGE_CHANGE_REPORT_SQL),
    (staging.ignored_identity_changes, staging.IGNORED_IDENTITY_CHANGES_SQL),
    (staging.repeated_staging_loads, staging.REPEATED_STAGING_LOADS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, data_root, tables, query, sql):
    folder = f"{data_root}/{tables}"
    assert_same(query(spark, folder), folder, sql, drop=("updated_at",))


LAKE_CASES = [
    (jobs.load_bronze_to_silver, jobs.LOAD_BRONZE_TO_SILVER_SQL),
    (jobs.build_gold_days, jobs.BUILD_GOLD_DAYS_SQL),
    (jobs.load_landed_files, jobs.LOAD_LANDED_FILES_SQL),
    (jobs.rejected_purchase_rows, jobs.REJECTED_PURCHASE_ROWS_SQL),
    (jobs.gold_monthly_spend_sql, jobs.GOLD_MONTHLY_SPEND_SQL),
    (jobs.stage_gold_rows, jobs.STAGE_GOLD_ROWS_SQL),
    (jobs.rebuild_latest_gold_day, jobs.REBUILD_LATEST_GOLD_DAY_SQL),
    (jobs.merge_staging_into_summary, staging.MERGE_STAGING_INTO_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", LAKE_CASES, ids=[c[0].__name__ for c in LAKE_CASES])
def test_lake_job_matches_reference(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql, drop=("updated_at", "load_date"))
