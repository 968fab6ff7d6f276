"""Approximate reports against exact answers, within their stated error."""

from reference import duckdb_rows

from spendlake.plans.derived import LANDING_SQL
from spendlake.plans.spend import approx_distinct_customers_per_day, approx_purchase_amount_quantiles
from spendlake.plans.summary import LOADED_SUMMARY_SQL, approx_spend_quantiles


def _rank_ok(values, estimate, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - q * n) <= tolerance * n + 1 for r in ranks)


def test_distinct_customers(spark, odd_tables):
    exact = dict(
        duckdb_rows(
            odd_tables,
            LANDING_SQL + "SELECT ingestion_date, count(DISTINCT customer_id) FROM silver GROUP BY 1",
        )
    )
    est = {r.ingestion_date: r.customers_est for r in approx_distinct_customers_per_day(spark, odd_tables).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_purchase_amount_quantiles(spark, odd_tables):
    rows = duckdb_rows(odd_tables, LANDING_SQL + "SELECT ingestion_date, amount_aud FROM silver")
    by_day = {}
    for d, v in rows:
        by_day.setdefault(d, []).append(v)
    for r in approx_purchase_amount_quantiles(spark, odd_tables).collect():
        assert _rank_ok(by_day[r.ingestion_date], r.p50, 0.5)
        assert _rank_ok(by_day[r.ingestion_date], r.p95, 0.95)


def test_spend_quantiles(spark, odd_tables):
    totals = [r[0] for r in duckdb_rows(odd_tables, LOADED_SUMMARY_SQL.replace("SELECT * FROM loaded", "SELECT total_spent_aud FROM loaded WHERE total_spent_aud IS NOT NULL"))]
    out = {r.q: r.total_est for r in approx_spend_quantiles(spark, odd_tables).collect()}
    assert set(out) == {0.5, 0.9, 0.99}
    for q, est in out.items():
        assert _rank_ok(totals, est, q)
