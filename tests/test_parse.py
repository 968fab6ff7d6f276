"""Parsing and validating purchase lines, on dirty lines built here.

The names, e-mails and amounts below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlake.functions.fields import split_fields
from spendlake.operators.parse import parse_lines
from spendlake.operators.validate import with_reject_reason
from spendlake.schemas import PURCHASE_LINES

LONG = "x" * 250 + "@e.test"  # 257 characters
EMOJI_NAME = "\U0001F600" * 200  # 200 code points, 400 UTF-16 units

LINES = [
    (1, "h1,h2,h3,h4,h5,h6,h7,h8"),
    (2, "1,Ana,Ito,a@x.test,1,2024-01-15,10.00,USD"),
    (3, "x,Bo,Ng,b@x.test,2,2024-01-15,20.00,USD"),
    (4, "3,Cy,Oh,c@x.test,3,15/01/2024,30.00,USD"),
    (5, "4,Di,Po,d@x.test,4,2024-01-15,abc,USD"),
    (6, "5,,Qi,e@x.test,5,2024-01-15,50.00,USD"),
    (7, "6,,,f@x.test,6,2024-01-15,60.00,USD"),
    (8, "7,Ed,Ra,g@x.test,7,2024-01-15,70.00,usd"),
    (9, "9,Gi,Tu,i@x.test,9,2024-01-15"),
    (10, "10,Ha,Uy,j@x.test,10,2024-01-15,100.00,USD,extra"),
    (11, '11,"Io, Jr",Vo,k@x.test,11,2024-01-15,-5.00,USD'),
    (12, "2147483648,Jo,Wu,l@x.test,12,2024-02-30,1.00,USD"),
    (13, "13,Ka,Xi,m@x.test,13,2024-01-15,NaN,USD"),
    (14, '14,"",Yu,n@x.test,14,2024-1-5,14.00,USD'),
    (15, ""),
    (16, ",Lu,Za,o@x.test,16,2024-01-15,1.00,USD"),
    (17, "17,Mo,Ab,p@x.test,17,,1.00,USD"),
    (18, f"18,Na,Bc,{LONG},18,2024-01-15,1.00,USD"),
    (19, "0019,Ol,Cd,q@x.test,+19,2024-01-15,1e3,USD"),
    (20, "20,Pa,De,r@x.test,,2024-01-15,$15.00,USD"),
    (21, "21,Qu,Ef,s@x.test,21,2024-01-15,1O.50,USD"),
    (22, "22,Ra,Fg,t@x.test,22,2024-01-15,0.00,"),
    (23, f"23,{EMOJI_NAME},Gh,u@x.test,23,2024-01-15,.5,USD"),
    (24, "24, Sa,Hi,v@x.test,24,2024-01-15, 7.5,USD"),
    (25, "25,Ta,Ij,w@x.test,25,2024-13-01,7.5,USD"),
    (26, "26,Ul,Jk,x@x.test,26,2024-01-15,7.5,USD,"),
    (27, "27,Vo,Kl,y@x.test,99999999999,2024-01-15,7.5,USD"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([(7, n, t) for n, t in LINES], PURCHASE_LINES)
    rows = with_reject_reason(parse_lines(lines)).collect()
    return {r.line_no: r for r in rows}


def test_header_and_blank_lines_give_no_row(parsed):
    assert 1 not in parsed and 15 not in parsed
    assert len(parsed) == len(LINES) - 2


def test_fields_bind_by_position(parsed):
    r = parsed[2]
    assert (r.customer_id, r.first_name, r.last_name, r.email) == (1, "Ana", "Ito", "a@x.test")
    assert (r.purchase_id, r.purchase_date, r.amount, r.currency) == (
        1,
        dt.date(2024, 1, 15),
        10.0,
        "USD",
    )
    assert not r.malformed and r.reject_reason is None


def test_quoted_comma_and_quoted_empty(parsed):
    assert parsed[11].first_name == "Io, Jr" and parsed[11].last_name == "Vo"
    assert not parsed[11].malformed and parsed[11].amount == -5.0
    assert parsed[14].first_name is None and not parsed[14].malformed


def test_leading_empty_field_is_kept(parsed):
    r = parsed[16]
    assert r.customer_id is None and r.first_name == "Lu" and not r.malformed
    assert r.reject_reason == "missing_customer_id"


def test_type_failures_are_malformed(parsed):
    for n in (3, 4, 5, 12, 20, 21, 25, 27):
        assert parsed[n].malformed, n
        assert parsed[n].reject_reason == "malformed", n
    assert parsed[3].customer_id is None
    assert parsed[12].customer_id is None and parsed[12].purchase_date is None
    assert parsed[25].purchase_date is None
    assert parsed[27].purchase_id is None


def test_field_counts(parsed):
    assert parsed[9].malformed and parsed[9].amount is None and parsed[9].currency is None
    assert parsed[10].malformed and parsed[10].currency == "USD"
    assert parsed[26].malformed


def test_lenient_but_valid_forms(parsed):
    r = parsed[19]
    assert (r.customer_id, r.purchase_id, r.amount) == (19, 19, 1000.0) and not r.malformed
    assert parsed[14].purchase_date == dt.date(2024, 1, 5)
    assert parsed[23].amount == 0.5


def test_nothing_is_trimmed(parsed):
    r = parsed[24]
    assert r.first_name == " Sa"
    assert r.malformed and r.amount is None


def test_reject_reasons(parsed):
    assert parsed[13].reject_reason == "invalid_amount"
    assert parsed[17].reject_reason == "missing_purchase_date"
    assert not parsed[17].malformed
    assert parsed[18].reject_reason == "too_long"
    assert parsed[23].reject_reason is None  # 203 code points is within 255
    assert parsed[22].reject_reason is None and parsed[22].currency is None
    assert parsed[6].reject_reason is None and parsed[7].reject_reason is None


def test_valid_and_rejected_cover_every_row(parsed):
    valid = [r for r in parsed.values() if r.reject_reason is None]
    rejected = [r for r in parsed.values() if r.reject_reason is not None]
    assert len(valid) + len(rejected) == len(parsed)


def test_split_valid_covers_every_row(spark):
    from spendlake.operators.validate import split_valid

    lines = spark.createDataFrame([(7, n, t) for n, t in LINES], PURCHASE_LINES)
    parsed = parse_lines(lines)
    valid, rejected = split_valid(parsed)
    assert valid.count() + rejected.count() == parsed.count()
    assert "reject_reason" not in valid.columns
    assert rejected.where("reject_reason IS NULL").count() == 0


@pytest.mark.parametrize(
    "written, name",
    [('"Ann" Marie', "Ann Marie"), ('Ann "x,y" B', "Ann x,y B"), ('"Ann ""A, B"""', "Ann A, B"), ('""', None), ('" "', " ")],
)
def test_quotes_may_stand_anywhere_in_a_field(spark, written, name):
    lines = spark.createDataFrame([(1, 2, f"1,{written},Ito,a@x.test,1,2024-01-15,1.00,USD")], PURCHASE_LINES)
    row = parse_lines(lines).first()
    assert (row.first_name, row.last_name, row.currency, row.malformed) == (name, "Ito", "USD", False)


def test_a_very_long_field_is_split(spark):
    long = '"a,b" c' * 200_000
    lines = spark.createDataFrame([(1, 2, f"1,{long},Ito,a@x.test,1,2024-01-15,1.00,USD")], PURCHASE_LINES)
    assert parse_lines(lines).first().first_name == long.replace('"', "")


@pytest.mark.parametrize("line", ["", ",", ",,a,", "a,b c, d ,", "1,Ana,Ito,a@x.test,1,2024-01-15,10.00,USD"])
def test_lines_split_alike_with_and_without_quotes(spark, line):
    """Only lines with quotes need the pattern; the others are split at every comma, trailing empty fields included."""
    quoted = ",".join(f'"{part}"' for part in line.split(","))
    rows = spark.createDataFrame([(line,), (quoted,)], "line string").select(split_fields(F.col("line")).alias("fields"))
    plain, pattern = ([f.replace('"', "") for f in r.fields] for r in rows.collect())
    assert plain == pattern == line.split(",")
