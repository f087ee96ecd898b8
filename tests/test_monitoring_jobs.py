"""Band default rates agree with DuckDB; the stability index agrees with a direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabspark.plans import application_sql, monitoring_jobs
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_band_rate_by_month(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(monitoring_jobs.band_rate_by_month_job(spark, tables), duck(tables),
                     application_sql.BAND_RATE_BY_MONTH_SQL)


def test_psi_against_direct_computation(spark):
    # Made-up rows: a shifted test distribution, a missing value and an infinity.
    rng = np.random.default_rng(7)
    train = [("train", float(v)) for v in rng.normal(0, 1, 400)] + [("train", None)]
    test = [("test", float(v)) for v in rng.normal(0.5, 1, 300)] + [("test", float("inf"))]
    df = spark.createDataFrame(train + test, "split string, x double")
    got = monitoring_jobs.population_stability(df, ["x"]).first()

    base = np.array([v for s, v in train if v is not None])
    cuts = np.quantile(base, [i / 10 for i in range(1, 10)])

    def bins(vals):
        out = []
        for v in vals:
            if v is None or not math.isfinite(v):
                out.append(-1)
            else:
                out.append(int(np.sum(cuts < v)))
        return out

    tb, ob = bins([v for _, v in train]), bins([v for _, v in test])
    psi = 0.0
    for b in set(tb) | set(ob):
        pb = max(tb.count(b) / len(tb), 1e-4)
        po = max(ob.count(b) / len(ob), 1e-4)
        psi += (po - pb) * math.log(po / pb)
    assert got.psi == pytest.approx(psi, rel=1e-9)
    assert got.n_base == len(tb) and got.n_other == len(ob)
