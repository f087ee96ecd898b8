"""Exact quantiles against numpy, with ranges narrowed in several passes."""

from __future__ import annotations

import numpy as np
import pytest

from tabspark.operators.quantiles import exact_quantiles, finite_values

QUANTILES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("most_ranked", [3, 200, 100_000])
def test_quantiles_equal_a_full_sort(spark, most_ranked):
    rng = np.random.default_rng(3)
    columns = {
        "spread": rng.normal(size=5000), "tied": rng.integers(0, 3, 5000).astype(float),
        "one value": np.full(5000, 7.0), "hot": np.where(rng.random(5000) < 0.4, 0.0, rng.normal(size=5000)),
    }
    rows = [tuple(map(float, r)) for r in zip(*columns.values())]
    rows += [(None,) * 4, (float("nan"),) * 4, (float("inf"),) * 4]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns)).selectExpr("*", "double(null) empty")
    got = exact_quantiles(finite_values(df, df.columns), QUANTILES, most_ranked)
    assert set(got) == set(columns)
    for name, values in columns.items():
        assert got[name] == pytest.approx(np.quantile(values, QUANTILES).tolist(), rel=1e-12, abs=1e-12)


def test_no_rows_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([], "feature string, x double"), QUANTILES) == {}
