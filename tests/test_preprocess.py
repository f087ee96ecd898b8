"""The preprocess stage keeps every eligible row once, with exact split sizes and label quotas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabspark.operators import cleaning, splitting
from tabspark.plans import stages as st
from tabspark.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_preprocess_sizes_and_quotas(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    store = st.StageStore(spark, root=str(tmp_path / "stages"))
    out = st.preprocess_stage(spark, tables, store)
    rows = st.read_preprocessed(spark, out)
    eligible, _ = cleaning.filter_funnel(read_table(spark, tables, "applications"))
    n = eligible.count()
    assert rows.count() == n
    assert "mostly_null" not in rows.columns and "near_constant" not in rows.columns
    assert rows.columns[0] == "abs_customer"
    n_train, n_val, n_test = splitting.split_sizes(n, 0.2, 0.1)
    counts = {(r.split, r.target): r["count"] for r in rows.groupBy("split", "target").count().collect()}
    labels = {r.target: r["count"] for r in eligible.groupBy("target").count().collect()}
    test_q = splitting.largest_remainder(n_test, labels)
    val_q = splitting.largest_remainder(n_val, {k: labels[k] - test_q[k] for k in labels})
    for y in labels:
        assert counts.get(("test", y), 0) == test_q[y]
        assert counts.get(("validation", y), 0) == val_q[y]
        assert counts.get(("train", y), 0) == labels[y] - test_q[y] - val_q[y]
    # The same input and settings give the same membership.
    again = st.preprocess(read_table(spark, tables, "applications"))[0]
    key = ["app_id", "split"]
    assert rows.select(*key).exceptAll(again.select(*key)).count() == 0
    assert again.select(*key).exceptAll(rows.select(*key)).count() == 0
    assert rows.where(F.col("the_date") > F.lit("2024-07-31 00:00:00").cast("timestamp_ntz")).count() == 0
