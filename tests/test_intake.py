"""Parsing of delivered CSV files agrees with Python's csv module on every file."""

from __future__ import annotations

import csv
import io
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tabspark.sources import intake

TOKENS = set(intake.MISSING_TOKENS)


def _expected(tables_dir: str):
    """File status and typed rows computed file by file in plain Python."""
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id, content FROM '{tables_dir}/intake_files.parquet'").fetchall()
    status, rows = {}, {}
    for fid, content in files:
        if not content:
            status[fid] = ("empty", 0, 0)
            continue
        lines = re.split(r"\r?\n", content)
        header = next(csv.reader([lines[0]]))
        data = [ln for ln in lines[1:] if ln != ""]
        if not data:
            status[fid] = ("no_rows", 0, 0)
            continue
        recs = [next(csv.reader([ln])) for ln in data]
        if any(len(r) > len(header) for r in recs):
            status[fid] = ("parse_error", len(data), 0)
            continue
        recs = [[None if (v == "" or v in TOKENS) else v for v in r] + [None] * (len(header) - len(r))
                for r in recs]
        t = [dict(zip(header, r))["target"] for r in recs]
        if any(x not in ("0", "1") for x in t) or len(set(t)) < 2:
            st = "bad_label"
        elif any(d is not None and not _iso(d) for d in (dict(zip(header, r))["the_date"] for r in recs)):
            st = "bad_date"
        else:
            st = "ok"
        status[fid] = (st, len(data), sum(v is None for r in recs for v in r))
        rows[fid] = [dict(zip(header, r)) for r in recs]
    return status, rows


def _iso(d: str) -> bool:
    import datetime

    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
        return False
    try:
        datetime.date.fromisoformat(d)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_status_and_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    want_status, want_rows = _expected(tables)
    files = spark.read.parquet(f"{tables}/intake_files.parquet")
    got = {r.file_id: (r.status, r.n_rows, r.n_null_fields) for r in intake.file_status(files).collect()}
    assert got == want_status
    scanned = intake.scan_files(files).collect()
    readable = {f for f, (s, _, _) in want_status.items() if s in intake.READABLE}
    assert {r.file_id for r in scanned} == readable
    by_key = {(r.file_id, r.line_no): r for r in scanned}
    for fid in readable:
        for i, rec in enumerate(want_rows[fid], start=1):
            got_row = by_key[(fid, i)]
            assert got_row.abs_customer == rec["abs_customer"]
            assert got_row.the_date == rec["the_date"]
            assert got_row.purpose == rec["purpose"]
            assert got_row.education == rec["education"]
            if rec["income"] is not None:
                assert got_row.income == float(rec["income"])
            else:
                assert got_row.income is None


def test_made_up_file(spark):
    # Made-up files for the test: quotes, tokens, CRLF, over-wide row, header only, empty.
    header = "the_date,abs_customer,age,disbursement,income,credit_score,employment_length," \
             "home_ownership,purpose,education,marital_status,target"
    good = header + '\r\n2024-01-02,c1,30,600,NA,700,3,RENT,"debt, ""big""",College,Single,1\r\n' \
                    '2024-01-03,c2,,,1e3,N/A,4, RENT ,car,#N/A,Married,0'
    wide = header + "\n2024-01-02,c1,30,600,1,700,3,RENT,car,College,Single,1,extra\n"
    bad_date = header + "\n2024-02-30,c1,30,600,1,700,3,RENT,car,College,Single,1\n" \
                        "2024-02-01,c1,30,600,1,700,3,RENT,car,College,Single,0\n"
    files = spark.createDataFrame(
        [(1, "a.csv", good), (2, "b.csv", wide), (3, "c.csv", header + "\n"), (4, "d.csv", ""),
         (5, "e.csv", bad_date)],
        "file_id long, file_name string, content string").selectExpr("*", "timestamp_ntz'2024-01-01' AS received_at")
    st = {r.file_id: r.status for r in intake.file_status(files).collect()}
    assert st == {1: "ok", 2: "parse_error", 3: "no_rows", 4: "empty", 5: "bad_date"}
    rows = {r.line_no: r for r in intake.scan_files(files).where("file_id = 1").collect()}
    assert rows[1].purpose == 'debt, "big"' and rows[1].income is None and rows[1].target == 1
    assert rows[2].age is None and rows[2].income == 1000.0 and rows[2].home_ownership == " RENT "
    assert rows[2].education is None and rows[2].credit_score is None


def test_fields_with_many_doubled_quotes(spark):
    field = '""' * 20_000 + ", x"
    df = spark.createDataFrame([(f'a,"{field}",,"b,c"',)], "line string")
    got = df.select(intake.split_fields(F.col("line")).alias("f")).first().f
    assert got == ["a", '"' * 20_000 + ", x", None, "b,c"]


def test_files_without_a_role_column_are_rejected(spark):
    # Made-up files.
    files = [(1, "the_date,target\n2024-01-01,0\n2024-01-02,1\n"), (2, "abs_customer,target\nx,0\ny,1\n"),
             (3, "the_date,abs_customer,target\n2024-01-01,x,0\n2024-01-02,y,1\n")]
    frame = spark.createDataFrame(files, "file_id long, content string").selectExpr(
        "file_id", "'f' file_name", "timestamp_ntz'2024-01-01' received_at", "content")
    accepted, status = intake.load_files(frame)
    assert {r["file_id"]: r["status"] for r in status.collect()} == {1: "missing_column", 2: "missing_column", 3: "ok"}
    assert {r["file_id"] for r in accepted.collect()} == {3}
