"""Demo-data draws stay within their error bounds; sinks read back what they wrote."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabspark.operators import synthetic
from tabspark.plans import sink_jobs, synthetic_jobs
from tabspark.sources.tables import EmptyTableError, read_csv_table, read_table, write_splits, write_table


def test_synth_credit_distributions(spark, sf001):
    df = synthetic_jobs.synth_credit_job(spark, sf001).cache()
    n = df.count()
    assert n == read_table(spark, sf001, "applications").count()
    assert df.select("abs_customer").distinct().count() == n
    row = df.agg(F.avg("age").alias("age"), F.avg(F.log("disbursement")).alias("ld"),
                 F.avg(F.log("income")).alias("li"), F.avg("employment_length").alias("el")).first()
    assert abs(row.age - 48.5) <= 4 * math.sqrt((62 ** 2 - 1) / 12) / math.sqrt(n)
    assert abs(row.ld - 7) <= 4 / math.sqrt(n) and abs(row.li - 10) <= 4 * 0.5 / math.sqrt(n)
    assert abs(row.el - 14.5) <= 4 * math.sqrt((30 ** 2 - 1) / 12) / math.sqrt(n)
    for col, k in [("home_ownership", 3), ("purpose", 4), ("education", 3), ("marital_status", 3)]:
        for r in df.groupBy(col).count().collect():
            p = 1 / k
            assert abs(r["count"] / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
    assert df.where(F.col("income").isNull()).count() == 0
    df.unpersist()


def test_risk_label_counts(spark, sf001):
    out = synthetic_jobs.risk_label_job(spark, sf001)
    for r in out.groupBy("p").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).collect():
        sd = math.sqrt(r.n * r.p * (1 - r.p))
        assert abs(r.ones - r.n * r.p) <= 4 * sd + 1e-9
    assert out.exceptAll(synthetic_jobs.risk_label_job(spark, sf001)).count() == 0


def test_inject_nulls_rate(spark, sf001):
    apps = read_table(spark, sf001, "applications")
    out = synthetic_jobs.inject_nulls_job(spark, sf001)
    for c in synthetic_jobs.NULLED:
        before = apps.where(F.col(c).isNotNull() & ~F.isnan(c)).count()
        after = out.where(F.col(c).isNotNull()).count()
        blanked = before - after
        assert abs(blanked - 0.05 * before) <= 4 * math.sqrt(before * 0.05 * 0.95)


def test_draws_do_not_depend_on_the_layout(spark, monkeypatch):
    monkeypatch.setattr(synthetic, "COPIES_PER_RUN", 100)
    rows = spark.range(3000).selectExpr("double(if(id < 1000, 30, id % 70)) age", "600D credit_score", "2e4 income")
    for draw in (lambda df: synthetic.risk_label(df, 7), lambda df: synthetic.inject_nulls(df, ["age", "income"], 0.3, 7)):
        one, other = draw(rows.coalesce(1)), draw(rows.repartition(7))
        assert one.count() == 3000 and one.exceptAll(other).count() == 0
    ones = synthetic.risk_label(rows, 7).where("age = 30").agg(F.avg("label")).first()[0]
    assert abs(ones - 0.18) < 0.05  # equal rows draw each


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_csv_round_trip(spark, request, which):
    tables = request.getfixturevalue(which)
    want = sink_jobs.nan_as_null(read_table(spark, tables, "applications"))
    got = sink_jobs.sink_table_job(spark, tables)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_split_folders_round_trip(spark, sf001):
    want = read_table(spark, sf001, "predictions")
    got = sink_jobs.sink_splits_job(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_report_round_trip(spark, sf001):
    from tabspark.operators import quality
    want = quality.dataset_profile(read_table(spark, sf001, "applications"))
    got = sink_jobs.sink_report_job(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_table_rejected(spark, tmp_out):
    empty = spark.createDataFrame([], "a int")
    with pytest.raises(EmptyTableError):
        write_table(empty, f"{tmp_out}/x.csv")


def test_empty_text_survives_csv(spark, tmp_out):
    rows = [(1, ""), (2, None), (3, '""'), (4, " a ")]
    df = spark.createDataFrame(rows, "id int, text string")
    write_table(df, f"{tmp_out}/empty", "csv")
    assert sorted(tuple(r) for r in read_csv_table(spark, f"{tmp_out}/empty", df.schema).collect()) == rows


def test_unknown_split_name_fails(spark, tmp_out):
    df = spark.createDataFrame([(s,) for s in ("train", "validation", "test", "other")], "split string")
    with pytest.raises(ValueError, match="other"):
        write_splits(df, f"{tmp_out}/unknown")


def test_repeated_rows_draw_each(spark):
    rows = spark.range(2000).selectExpr("30L AS age", "500D AS credit_score", "20000D AS income")
    ones = synthetic.risk_label(rows).agg({"label": "sum"}).first()[0]
    assert 500 < ones < 940  # p is 0.36
    blank = synthetic.inject_nulls(rows, ["income"], 0.5).where("income is null").count()
    assert 850 < blank < 1150
