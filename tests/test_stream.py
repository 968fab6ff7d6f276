"""The notice stream, stopped and restarted, ends where one batch load ends."""

import os
from collections import Counter

from pyspark.sql import functions as F

from spendlake.plans.load import load_folder
from spendlake.plans.spend import daily_usd_spend
from spendlake.plans.files import reject_counts_by_day
from spendlake.sources.lake import read_summary
from spendlake.sources.tables import read_notices
from spendlake.streaming.landed import (
    run_until_caught_up,
    streamed_daily_spend,
    streamed_reject_counts,
    streamed_silver,
)
from spendlake.plans.load import current_silver


def _values(df, drop=("updated_at",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_with_restart_equals_batch(spark, small_tables, scratch):
    feed = os.path.join(scratch, "notices")
    # four arrival runs cut at event-time quartiles
    micros = F.unix_micros(F.col("event_time"))
    bounds = read_notices(spark, small_tables).agg(
        F.percentile_approx(micros, [0.25, 0.5, 0.75], 10000).alias("b")
    ).first().b
    run = F.lit(1)
    for b in bounds:
        run = run + F.when(micros > F.lit(b), 1).otherwise(0)
    notices = read_notices(spark, small_tables).withColumn("_n", run)
    lake, checkpoint = os.path.join(scratch, "lake"), os.path.join(scratch, "checkpoint")
    for part in (1, 2):
        notices.where(F.col("_n") == part).drop("_n").coalesce(1).write.mode("append").parquet(feed)
    run_until_caught_up(spark, feed, small_tables, lake, checkpoint)
    # the same notices again, as a replayed delivery, and the rest
    for part in (2, 3, 4):
        notices.where(F.col("_n") == part).drop("_n").coalesce(1).write.mode("append").parquet(feed)
    run_until_caught_up(spark, feed, small_tables, lake, checkpoint)

    batch = os.path.join(scratch, "batch")
    load_folder(spark, small_tables, batch)
    assert _values(read_summary(spark, lake)) == _values(read_summary(spark, batch))
    assert _values(streamed_silver(spark, lake)) == _values(current_silver(spark, batch))
    assert _values(streamed_daily_spend(spark, lake)) == _values(daily_usd_spend(spark, small_tables))
    assert _values(streamed_reject_counts(spark, lake)) == _values(reject_counts_by_day(spark, small_tables))


def test_retried_batch_refreshes_day_tables(spark, small_tables, scratch, monkeypatch):
    """A batch whose day-table refresh failed after its load was published is
    retried; the retry publishes nothing new but still brings the day tables up."""
    import spendlake.streaming.landed as landed

    feed = os.path.join(scratch, "notices")
    read_notices(spark, small_tables).coalesce(1).write.parquet(feed)
    lake, checkpoint = os.path.join(scratch, "lake"), os.path.join(scratch, "checkpoint")
    real = landed.refresh_day_tables

    def fail(*args, **kwargs):
        raise RuntimeError("stopped before refreshing")

    monkeypatch.setattr(landed, "refresh_day_tables", fail)
    try:
        run_until_caught_up(spark, feed, small_tables, lake, checkpoint)
    except Exception:
        pass
    monkeypatch.setattr(landed, "refresh_day_tables", real)
    run_until_caught_up(spark, feed, small_tables, lake, checkpoint)
    assert _values(streamed_daily_spend(spark, lake)) == _values(daily_usd_spend(spark, small_tables))


def test_day_tables_are_written_without_a_cache(spark, small_tables, scratch, monkeypatch):
    """Each day table is computed once, and a day that lost its rows is emptied."""
    import datetime as dt

    from spendlake.streaming.landed import refresh_day_tables

    load_folder(spark, small_tables, scratch, through="silver")
    days = sorted({r.ingestion_date for r in current_silver(spark, scratch).select("ingestion_date").distinct().collect()})
    without = dt.date(1999, 1, 1)

    def fail(*args, **kwargs):
        raise AssertionError("rows were cached")

    monkeypatch.setattr(type(spark.range(0)), "persist", fail)
    refresh_day_tables(spark, scratch, [without, *days])
    found = {r.ingestion_date for r in streamed_daily_spend(spark, scratch).collect()}
    assert found == set(days)
    assert os.path.isdir(os.path.join(scratch, "daily_spend", f"ingestion_date={without}"))
