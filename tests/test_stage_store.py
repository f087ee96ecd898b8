"""Finished stages are skipped on rerun; an unfinished one runs again."""

from __future__ import annotations

from tabspark.plans.stages import StageStore, fingerprint


def test_finished_stage_is_skipped(spark, tmp_out):
    store = StageStore(spark, root=f"{tmp_out}/stages")
    calls = []

    def body(out: str) -> dict:
        calls.append(out)
        spark.range(3).write.mode("overwrite").parquet(f"{out}/table")
        return {"rows": 3}

    fp = fingerprint("demo", {"a": 1})
    out1, ran1 = store.run("demo", fp, body)
    out2, ran2 = store.run("demo", fp, body)
    assert ran1 and not ran2 and out1 == out2 and len(calls) == 1
    assert spark.read.parquet(f"{out1}/table").count() == 3


def test_stopped_stage_runs_again(spark, tmp_out):
    store = StageStore(spark, root=f"{tmp_out}/stages")
    fp = fingerprint("demo", {"a": 2})

    def failing(out: str) -> dict:
        spark.range(1).write.mode("overwrite").parquet(f"{out}/partial")
        raise RuntimeError("stopped")

    try:
        store.run("demo", fp, failing)
    except RuntimeError:
        pass
    assert not store.is_done("demo", fp)
    _, ran = store.run("demo", fp, lambda out: {})
    assert ran and store.is_done("demo", fp)


def test_settings_change_the_fingerprint():
    assert fingerprint("x", {"seed": 42}) != fingerprint("x", {"seed": 43})
    assert fingerprint("x", {"seed": 42}) == fingerprint("x", {"seed": 42})
