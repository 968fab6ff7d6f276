"""Object keys, ingestion days from paths, and version status."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlake.functions.keys import decode_key, is_csv_key, key_ingestion_date
from spendlake.operators.versions import file_versions
from spendlake.schemas import LANDED_FILES

KEYS = {
    "datalake/bronze/2024/01/15/a.csv": ("datalake/bronze/2024/01/15/a.csv", dt.date(2024, 1, 15), True),
    "datalake/bronze/2024/1/5/b+c%2Bd.csv": ("datalake/bronze/2024/1/5/b c+d.csv", dt.date(2024, 1, 5), True),
    "datalake/bronze/2024/01/15/sub/i.csv": ("datalake/bronze/2024/01/15/sub/i.csv", dt.date(2024, 1, 15), True),
    "datalake/bronze/2024/01/15/g.txt": ("datalake/bronze/2024/01/15/g.txt", dt.date(2024, 1, 15), False),
    "datalake/bronze/2024/01/15/h.CSV": ("datalake/bronze/2024/01/15/h.CSV", dt.date(2024, 1, 15), False),
    "datalake/bronze/2024/01/15/h.csv.bak": ("datalake/bronze/2024/01/15/h.csv.bak", dt.date(2024, 1, 15), False),
    "datalake/bronze/2024/02/30/e.csv": ("datalake/bronze/2024/02/30/e.csv", None, True),
    "datalake/bronze/2024/13/01/e.csv": ("datalake/bronze/2024/13/01/e.csv", None, True),
    "datalake/bronze/misc/f.csv": ("datalake/bronze/misc/f.csv", None, True),
    "datalake/bronze/2024/02/29/leap.csv": ("datalake/bronze/2024/02/29/leap.csv", dt.date(2024, 2, 29), True),
    "datalake/bronze/2024/01/15.csv": ("datalake/bronze/2024/01/15.csv", None, True),
}


def test_key_decoding_and_days(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "raw string")
    decoded = df.select("raw", decode_key(F.col("raw")).alias("key"))
    out = decoded.select(
        "raw", "key", key_ingestion_date(F.col("key")).alias("day"), is_csv_key(F.col("key")).alias("csv")
    ).collect()
    got = {r.raw: (r.key, r.day, r.csv) for r in out}
    assert got == KEYS


def _notice(file_id, key, when):
    return (file_id, "bucket", key, "ObjectCreated:Put", when)


@pytest.fixture(scope="module")
def versions(spark):
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [
        _notice(1, "datalake/bronze/2024/03/01/a.csv", t),
        _notice(2, "datalake/bronze/2024/03/01/a.csv", t + dt.timedelta(hours=1)),
        _notice(2, "datalake/bronze/2024/03/01/a.csv", t + dt.timedelta(hours=1)),
        _notice(3, "datalake/bronze/2024/03/01/b.csv", t),
        _notice(4, "datalake/bronze/2024/03/01/b.csv", t),
        _notice(5, "datalake/bronze/2024/03/01/c.txt", t),
        _notice(6, "datalake/bronze/misc/d.csv", t),
        _notice(7, "datalake/bronze/2024/03/01/x+y.csv", t),
        _notice(8, "datalake/bronze/2024/03/01/x%20y.csv", t + dt.timedelta(seconds=1)),
    ]
    df = spark.createDataFrame(rows, LANDED_FILES)
    return {r.file_id: r for r in file_versions(df).collect()}


def test_one_row_per_file_with_notice_count(versions):
    assert sorted(versions) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert versions[2].notices == 2 and versions[1].notices == 1


def test_status(versions):
    status = {k: v.status for k, v in versions.items()}
    assert status == {
        1: "superseded",
        2: "current",
        3: "superseded",
        4: "current",
        5: "not_csv",
        6: "bad_path",
        7: "superseded",
        8: "current",
    }


def test_same_decoded_key_is_one_key(versions):
    assert versions[7].object_key == versions[8].object_key == "datalake/bronze/2024/03/01/x y.csv"
