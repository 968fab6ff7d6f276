"""Reading drops straight from CSV folders gives the same rows as the line parser.

The purchases in these files are made up for the test.
"""

import datetime as dt
import os
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from spendlake.functions.keys import path_ingestion_date, relative_path
from spendlake.operators.parse import parse_lines
from spendlake.plans.load import current_gold, current_silver, load, load_csv_folder
from spendlake.schemas import BRONZE_COLUMNS, LANDED_FILES, PURCHASE_LINES
from spendlake.sources.bronze import read_bronze_csv
from spendlake.sources.lake import read_quarantine, read_summary
from spendlake.streaming.bronze import start_bronze_stream

HEADER = "h1,h2,h3,h4,h5,h6,h7,h8"
BODY = [
    "1,Ana,Ito,a@x.test,1,2024-01-15,10.00,USD",
    "x,Bo,Ng,b@x.test,2,2024-01-15,20.00,USD",
    '11,"Io, Jr",Vo,k@x.test,11,2024-01-15,-5.00,USD',
    "9,Gi,Tu,i@x.test,9,2024-01-15",
    "10,Ha,Uy,j@x.test,10,2024-01-15,100.00,USD,extra",
    ',Lu,Za,o@x.test,16,2024-01-15,1.00,USD',
    '14,"",Yu,n@x.test,14,2024-1-5,14.00,USD',
    '15,"Ann" Marie,Ann "x,y" B,"Ann ""A, B""",15,"2024-01-15",1.00,"US"D',
    '16,A\\,"B\\",c@x.test,16,2024-01-15,1.00,usd',
    '17,Never "closed,Xu,d@x.test,17,2024-01-15,1.00,USD',
    "24, Sa,Hi,v@x.test,24,2024-01-15, 7.5,USD",
    "0019,Ol,Cd,q@x.test,+19,2024-01-15,1e3,USD",
]
FILES = {
    "2024/01/15/a.csv": BODY,
    "2024/1/5/b c+d.csv": BODY[:2],
    "2024/01/15/sub/i.csv": BODY[2:4],
    "2024/01/15/g.txt": BODY,
    "2024/01/15/h.CSV": BODY,
    "2024/02/30/e.csv": BODY[:1],
    "misc/f.csv": BODY[:1],
}


@pytest.fixture(scope="module")
def bronze_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("bronze")
    for rel, body in FILES.items():
        path = root / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("\n".join([HEADER, *body]) + "\n", encoding="utf-8")
    return str(root)


def test_only_lower_case_csv_is_read(spark, bronze_root):
    files = {r.file_path.split(bronze_root.rstrip("/").split("/")[-1] + "/", 1)[1] for r in read_bronze_csv(spark, bronze_root).select("file_path").distinct().collect()}
    decoded = {f.replace("%20", " ") for f in files}
    assert decoded == {
        "2024/01/15/a.csv",
        "2024/1/5/b c+d.csv",
        "2024/01/15/sub/i.csv",
        "2024/02/30/e.csv",
        "misc/f.csv",
    }


def test_days_from_paths(spark, bronze_root):
    rows = read_bronze_csv(spark, bronze_root).select("file_path", "ingestion_date").distinct().collect()
    days = {r.file_path.rsplit("/", 1)[1].replace("%20", " "): r.ingestion_date for r in rows}
    assert days == {
        "a.csv": dt.date(2024, 1, 15),
        "b c+d.csv": dt.date(2024, 1, 5),
        "i.csv": dt.date(2024, 1, 15),
        "e.csv": None,
        "f.csv": None,
    }


def test_same_rows_as_line_parser(spark, bronze_root):
    from_files = (
        read_bronze_csv(spark, bronze_root)
        .where(F.col("file_path").endswith("/2024/01/15/a.csv"))
        .select(*BRONZE_COLUMNS, "malformed")
    )
    lines = spark.createDataFrame(
        [(1, n, t) for n, t in enumerate([HEADER, *BODY], start=1)], PURCHASE_LINES
    )
    from_lines = parse_lines(lines).select(*BRONZE_COLUMNS, "malformed")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(
        map(tuple, from_lines.collect()), key=repr
    )


def land(root, rel, body):
    path = root / rel
    os.makedirs(path.parent, exist_ok=True)
    path.write_text("\n".join([HEADER, *body]) + "\n", encoding="utf-8")


def layers(spark, lake):
    """Silver, gold, quarantine and summary, without run times and line numbers."""
    frames = (
        current_silver(spark, lake),
        current_gold(spark, lake),
        read_quarantine(spark, lake).select("object_key", "reject_reason", "ingestion_date"),
        read_summary(spark, lake).drop("updated_at"),
    )
    return [sorted(map(tuple, df.collect()), key=repr) for df in frames]


def test_folder_load_equals_line_table_load(spark, bronze_root, tmp_path):
    from_files, from_lines = str(tmp_path / "files"), str(tmp_path / "lines")
    report = load_csv_folder(spark, bronze_root, from_files)
    assert report.files_loaded == 3
    assert {r.object_key.removeprefix("datalake/bronze/"): r.status for r in report.skipped(spark).collect()} == {
        "2024/01/15/g.txt": "not_csv",
        "2024/01/15/h.CSV": "not_csv",
        "2024/02/30/e.csv": "bad_path",
        "misc/f.csv": "bad_path",
    }
    at = dt.datetime(2024, 2, 1)
    notices = [(n, "b", "datalake/bronze/" + quote_plus(rel, safe="/"), "put", at) for n, rel in enumerate(FILES)]
    lines = [(n, i, t) for n, body in enumerate(FILES.values()) for i, t in enumerate([HEADER, *body], start=1)]
    load(spark, from_lines, spark.createDataFrame(notices, LANDED_FILES), spark.createDataFrame(lines, PURCHASE_LINES))
    assert layers(spark, from_files) == layers(spark, from_lines)


def test_quarantine_holds_the_rejected_rows_as_text(spark, bronze_root, tmp_path):
    load_csv_folder(spark, bronze_root, str(tmp_path), through="silver")
    found = read_quarantine(spark, str(tmp_path)).where("object_key LIKE '%/a.csv'").select("line", "reject_reason").collect()
    assert {tuple(r) for r in found} == {
        (BODY[1], "malformed"),
        (BODY[3], "malformed"),
        (BODY[4], "malformed"),
        (BODY[5], "missing_customer_id"),
        (BODY[9], "malformed"),
        (BODY[10], "malformed"),
    }


def test_a_rewritten_file_replaces_its_rows(spark, tmp_path):
    bronze, lake = tmp_path / "bronze", str(tmp_path / "lake")
    land(bronze, "2024/01/15/a.csv", BODY[:1])
    land(bronze, "2024/01/16/b.csv", BODY[:1])
    load_csv_folder(spark, str(bronze), lake)
    assert load_csv_folder(spark, str(bronze), lake).files_loaded == 0
    land(bronze, "2024/01/15/a.csv", [BODY[0].replace("10.00", "4.00")])
    os.utime(bronze / "2024/01/15/a.csv", (4e9, 4e9))
    assert load_csv_folder(spark, str(bronze), lake).files_loaded == 1
    assert [float(r.total_spent_aud) for r in read_summary(spark, lake).collect()] == [21.0]


def test_stream_builds_the_same_lake_as_a_batch_load(spark, tmp_path):
    bronze = tmp_path / "bronze"
    streamed, loaded, checkpoint = (str(tmp_path / name) for name in ("streamed", "loaded", "checkpoint"))
    land(bronze, "2024/01/15/a.csv", BODY)
    land(bronze, "misc/f.csv", BODY[:1])
    start_bronze_stream(spark, str(bronze), streamed, checkpoint, 1).awaitTermination()
    land(bronze, "2024/1/5/b.csv", BODY[:3])
    land(bronze, "2024/01/15/x.txt", BODY)
    start_bronze_stream(spark, str(bronze), streamed, checkpoint, 1).awaitTermination()
    load_csv_folder(spark, str(bronze), loaded)
    assert layers(spark, streamed) == layers(spark, loaded)
    assert current_silver(spark, streamed).count() == 7
    bad = spark.read.parquet(f"{streamed}/reports/*/versions").where("status = 'bad_path'")
    assert [r.object_key for r in bad.collect()] == ["datalake/bronze/misc/f.csv"]


@pytest.mark.parametrize("root", ["/data/b+c d", "file:///data/b+c d/", "hdfs:///data/b+c d"])
def test_paths_below_a_root_however_the_store_is_named(spark, root):
    path = "file:///data/b+c%20d/2024/1/5/x%20y.csv" if root.startswith("file") else "hdfs://host:8020/data/b+c%20d/2024/1/5/x%20y.csv"
    found = spark.range(1).select(relative_path(F.lit(path), root), path_ingestion_date(F.lit(path), root)).first()
    assert tuple(found) == ("2024/1/5/x y.csv", dt.date(2024, 1, 5))
