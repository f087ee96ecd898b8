"""Checks, filters and profiles of the application table agree with their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabspark.operators import cleaning, splitting
from tabspark.plans import application_jobs as aj
from tabspark.plans import application_sql as sql
from tabspark.plans import score_band
from tests.oracle import assert_same_rows, duck

CASES = [
    (aj.check_binary_target_job, sql.CHECK_BINARY_TARGET_SQL),
    (aj.check_dates_job, sql.CHECK_DATES_SQL),
    (aj.check_duplicate_keys_job, sql.CHECK_DUPLICATE_KEYS_SQL),
    (aj.check_duplicate_rows_job, sql.CHECK_DUPLICATE_ROWS_SQL),
    (aj.check_infinite_job, sql.CHECK_INFINITE_SQL),
    (aj.null_profile_job, sql.NULL_PROFILE_SQL),
    (aj.class_balance_job, sql.CLASS_BALANCE_SQL),
    (aj.dataset_profile_job, sql.DATASET_PROFILE_SQL),
    (aj.filter_max_date_job, sql.FILTER_MAX_DATE_SQL),
    (aj.filter_min_amount_job, sql.FILTER_MIN_AMOUNT_SQL),
    (aj.filter_min_age_job, sql.FILTER_MIN_AGE_SQL),
    (aj.filter_funnel_job, sql.FILTER_FUNNEL_SQL),
    (aj.drop_sparse_columns_job, sql.DROP_SPARSE_COLUMNS_SQL),
    (aj.drop_near_constant_columns_job, sql.DROP_NEAR_CONSTANT_COLUMNS_SQL),
    (aj.infer_feature_types_job, sql.INFER_FEATURE_TYPES_SQL),
    (aj.assign_row_key_job, sql.ASSIGN_ROW_KEY_SQL),
    (score_band.score_band_auc_job, sql.SCORE_BAND_AUC_SQL),
    (aj.quality_report_job, sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), statement)


def test_split_sizes_exact():
    assert splitting.split_sizes(1000, 0.2, 0.1) == (700, 100, 200)
    assert splitting.split_sizes(101, 0.2, 0.1) == (70, 10, 21)
    assert splitting.largest_remainder(200, {0: 900, 1: 100}) == {0: 180, 1: 20}
    assert splitting.largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    with pytest.raises(ValueError):
        splitting.split_sizes(10, 0.6, 0.5)


def test_stratified_split_quotas(spark):
    rows = [(i, 1 if i < 100 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, target int")
    out = splitting.split(df, "target").groupBy("split", "target").count().collect()
    got = {(r.split, r.target): r["count"] for r in out}
    assert got == {("train", 0): 630, ("train", 1): 70, ("validation", 0): 90, ("validation", 1): 10,
                   ("test", 0): 180, ("test", 1): 20}


def test_split_ignores_partitioning_and_covers_rows(spark, sf001):
    df = aj.applications(spark, sf001)
    a = splitting.split(df, "target").select("app_id", "split")
    b = splitting.split(df.repartition(3), "target").select("app_id", "split")
    assert a.count() == df.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_job_sizes(spark, sf001):
    out = aj.split_stratified_job(spark, sf001)
    n = out.count()
    n_train, n_val, n_test = splitting.split_sizes(n, 0.2, 0.1)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": n_train, "validation": n_val, "test": n_test}
    rnd = {r.split: r["count"] for r in aj.split_random_job(spark, sf001).groupBy("split").count().collect()}
    assert rnd == counts


def test_kfold_balanced(spark, sf001):
    out = aj.kfold_assign_job(spark, sf001)
    per = out.groupBy("target", "fold").count().groupBy("target").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("k")).collect()
    for r in per:
        assert r.spread <= 1 and r.k == 5


def test_feature_kinds_match_exact_typing(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        apps = aj.applications(spark, tables)
        exact = {r.column_name: r.kind for r in cleaning.infer_feature_types(apps).collect()}
        assert cleaning.feature_kinds(apps) == exact


def test_feature_kinds_boundary(spark):
    rows = [(i % 19, i % 20, float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "a long, b long, c double")
    assert cleaning.feature_kinds(df) == {"a": "categorical", "b": "numerical", "c": "numerical"}
