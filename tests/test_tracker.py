"""The run tables keep tags, dotted-key parameters, finite metrics and the newest status."""

from __future__ import annotations

import math

from tabspark.operators import runs as run_ops
from tabspark.sources.tracker import Tracker, flatten


def test_flatten():
    assert flatten({"model": {"type": "gbt", "hp": {"lr": 0.1}}, "k": 3}) == {
        "model.type": "gbt", "model.hp.lr": "0.1", "k": "3"}


def test_run_lifecycle(spark, tmp_out):
    t = Tracker(spark, f"{tmp_out}/tracking")
    # A made-up run with made-up metric values.
    rid = t.start_run("exp", "first", tags={"stage": "train"})
    t.log_params(rid, {"model": {"type": "gbt"}})
    t.log_metrics(rid, {"val_auc": 0.7, "bad": math.nan, "worse": math.inf, "text": "x", "flag": True}, step=0)
    t.log_metrics(rid, {"val_auc": 0.8}, step=1)
    assert t.runs().first().status == "RUNNING"
    t.end_run(rid, "FINISHED")
    run = t.runs().first()
    assert run.status == "FINISHED" and run.end_time is not None and run.run_name == "first"
    kinds = {(r.kind, r.key, r.value) for r in t.params().collect()}
    assert ("tag", "stage", "train") in kinds and ("param", "model.type", "gbt") in kinds
    names = sorted(r.name for r in t.metrics().collect())
    assert names == ["val_auc", "val_auc"]
    latest = run_ops.latest_metrics(t.metrics()).first()
    assert latest.value == 0.8 and latest.step == 1
