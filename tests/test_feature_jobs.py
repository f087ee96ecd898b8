"""Encoders, scalers and selectors agree with DuckDB statements and with small hand-made cases."""

from __future__ import annotations

import pytest

from tabspark.operators import encoding, scaling, selection
from tabspark.plans import feature_jobs as fj
from tabspark.plans import feature_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (fj.encode_frequency_job, sql.ENCODE_FREQUENCY_SQL),
    (fj.encode_target_job, sql.ENCODE_TARGET_SQL),
    (fj.encode_one_hot_job, sql.ENCODE_ONE_HOT_SQL),
    (fj.scale_standard_job, sql.SCALE_STANDARD_SQL),
    (fj.scale_minmax_job, sql.SCALE_MINMAX_SQL),
    (fj.scale_robust_job, sql.SCALE_ROBUST_SQL),
    (fj.select_anova_job, sql.SELECT_ANOVA_SQL),
    (fj.select_mutual_info_job, sql.SELECT_MUTUAL_INFO_SQL),
    (fj.feature_state_io_job, sql.FEATURE_STATE_IO_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), statement)


def _cats(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 1), ("b", 0), ("b", 0), ("c", 1), ("d", 0),
            (None, 0), (None, 1)]
    return spark.createDataFrame(rows, "cat string, target int")


@pytest.mark.parametrize("cutoff,want", [
    (0.995, {"a": 5, "b": 3, "c": 1, "d": 1, None: 1}),
    (1.0, {"a": 5, "b": 3, "c": 1, "d": 1, None: 0}),
    (0.5, {"a": 5, "b": 5 / 3, "c": 5 / 3, "d": 5 / 3, None: 5 / 3}),
    (0.4, {"a": 2.5, "b": 2.5, "c": 2.5, "d": 2.5, None: 2.5}),
])
def test_frequency_cutoffs(spark, cutoff, want):
    model = encoding.fit_frequency(_cats(spark), ["cat"], cutoff)
    got = {r.value: r.encoded for r in model.table.collect()}
    assert got == pytest.approx(want)


def test_target_and_unseen(spark):
    model = encoding.fit_target(_cats(spark), ["cat"])
    got = {r.value: r.encoded for r in model.table.collect()}
    assert got == pytest.approx({"a": 0.4, "b": 1 / 3, "c": 1.0, "d": 0.0, None: 5 / 12})
    new = spark.createDataFrame([("z",), (None,), ("a",)], "cat string")
    out = sorted((r.cat_target_encoded for r in model.transform(new).collect()))
    assert out == pytest.approx(sorted([5 / 12, 5 / 12, 0.4]))


def test_one_hot_all_zero_for_unseen(spark):
    model = encoding.fit_one_hot(_cats(spark), ["cat"])
    new = spark.createDataFrame([("z",), (None,), ("b",)], "cat string")
    rows = model.transform(new).collect()
    assert [sum(r) for r in rows].count(0) == 2 and sum(rows[2]) == 1


def test_scalers_by_hand(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, 5.0)], "x double, c double")
    expect = {
        "standard": [-0.848528, -0.565685, -0.282843, 1.697056],
        "minmax": [0.0, 0.111111, 0.222222, 1.0],
        "robust": [-0.5, -0.166667, 0.166667, 2.5],
    }
    for method, want in expect.items():
        out = scaling.fit_scaler(df, ["x", "c"], method).transform(df).collect()
        assert [round(r.x, 6) for r in out[:4]] == pytest.approx(want, abs=1e-6)
        assert out[4].x is None and all(r.c == 0 for r in out)


def test_selectors_by_hand(spark):
    df = spark.createDataFrame([(float(i), 0 if i <= 3 else 1) for i in range(1, 7)], "x double, target int")
    assert selection.anova_f(df, ["x"]).first().f_stat == pytest.approx(13.5)
    mi = selection.mutual_information(df, ["x"], n_bins=2).first().mi
    assert mi == pytest.approx(0.693147, abs=1e-6)


def test_one_hot_state_round_trip(spark, tmp_out):
    model = encoding.fit_one_hot(_cats(spark), ["cat"])
    model.save(f"{tmp_out}/oh")
    loaded = encoding.load_encoder(spark, f"{tmp_out}/oh")
    assert loaded.output_columns() == ["cat_a", "cat_b", "cat_c", "cat_d"]
    new = spark.createDataFrame([("b",), ("z",)], "cat string")
    assert [tuple(r) for r in loaded.transform(new).collect()] == [(0, 1, 0, 0), (0, 0, 0, 0)]


def test_one_hot_categories_that_differ_in_case_can_be_written(spark, tmp_out):
    df = spark.createDataFrame([("Rent",), ("RENT",), ("own",)], "home string")
    encoding.fit_one_hot(df, ["home"]).transform(df, keep_source=True).write.parquet(f"{tmp_out}/t")
    back = spark.read.parquet(f"{tmp_out}/t")
    assert len({c.lower() for c in back.columns}) == 4
    assert all(sum(r[1:]) == 1 for r in back.collect())
