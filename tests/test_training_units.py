"""Search candidates and approximate profiles on small inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabspark.operators import cleaning, quality, scaling, splitting
from tabspark.sources.tables import read_table

FEATURES = ["age", "disbursement", "income", "credit_score", "employment_length"]


def test_approx_distinct_within_bounds(spark, sf001):
    apps = read_table(spark, sf001, "applications")
    exact = {r.column_name: r.n_distinct for r in cleaning.distinct_profile(apps).collect()}
    for r in quality.approx_distinct_profile(apps).collect():
        e = exact[r.column_name]
        assert abs(r.n_distinct_approx - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_quartiles_rank_bounds(spark, sf001):
    apps = read_table(spark, sf001, "applications")
    for r in scaling.quartile_table(apps, FEATURES).collect():
        col = F.col(r.column_name).cast("double")
        vals = apps.select(col.alias("v")).where(
            F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != math.inf))
        n = vals.count()
        assert n == r.n_values
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            le = vals.where(F.col("v") <= v).count()
            ge = vals.where(F.col("v") >= v).count()
            assert le >= (q - 0.001) * n and ge >= (1 - q - 0.001) * n
