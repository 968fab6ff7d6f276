"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from spendlake.schemas import TABLE_SCHEMAS


def duckdb_rows(folder: str, sql: str, columns=None):
    """Run `sql` in DuckDB over views named after the landing tables in `folder`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def norm(value):
    """A comparable form: floats to 10 significant digits, aware times to naive UTC."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_multiset(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def diff(spark_rows, reference_rows, limit=5):
    """Rows only in Spark's result and only in the reference's, up to `limit` each."""
    a, b = as_multiset(spark_rows), as_multiset(reference_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_same(df, folder: str, sql: str, drop=()):
    """Assert a Spark DataFrame equals the reference SQL's rows, as multisets."""
    columns = [c for c in df.columns if c not in drop]
    got = [tuple(r) for r in df.select(*columns).collect()]
    want = duckdb_rows(folder, sql, columns)
    only_spark, only_ref = diff(got, want)
    assert not only_spark and not only_ref, (
        f"{len(got)} vs {len(want)} rows; only in Spark: {only_spark}; only in SQL: {only_ref}"
    )


def plan_text(df, mode: str = "formatted") -> str:
    """The text `df.explain(mode)` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
