"""Evaluation reports over the predictions table agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from tabspark.plans import evaluation_jobs as evj
from tabspark.plans import evaluation_sql as sql

from tests.oracle import assert_same_rows, duck

CASES = [
    (evj.apply_threshold_to_predictions, sql.APPLY_THRESHOLD_SQL),
    (evj.confusion_matrix_by_run, sql.CONFUSION_MATRIX_BY_RUN_SQL),
    (evj.threshold_metrics_by_run, sql.THRESHOLD_METRICS_BY_RUN_SQL),
    (evj.balanced_metrics_by_run, sql.BALANCED_METRICS_BY_RUN_SQL),
    (evj.roc_auc_by_run, sql.ROC_AUC_BY_RUN_SQL),
    (evj.log_loss_by_run, sql.LOG_LOSS_BY_RUN_SQL),
    (evj.roc_curve_by_run, sql.ROC_CURVE_BY_RUN_SQL),
    (evj.pr_curve_by_run, sql.PR_CURVE_BY_RUN_SQL),
    (evj.pr_auc_by_run, sql.PR_AUC_BY_RUN_SQL),
    (evj.threshold_sweep_by_run, sql.THRESHOLD_SWEEP_BY_RUN_SQL),
    (evj.optimal_threshold_by_run, sql.OPTIMAL_THRESHOLD_BY_RUN_SQL),
    (evj.classification_report_by_run, sql.CLASSIFICATION_REPORT_BY_RUN_SQL),
    (evj.prediction_table_by_run, sql.PREDICTION_TABLE_BY_RUN_SQL),
    (evj.evaluation_summary_by_run, sql.EVALUATION_SUMMARY_BY_RUN_SQL),
    (evj.split_summary_by_run, sql.SPLIT_SUMMARY_BY_RUN_SQL),
    (evj.train_val_metrics_by_run, sql.TRAIN_VAL_METRICS_BY_RUN_SQL),
    (evj.segment_auc_by_run, sql.SEGMENT_AUC_BY_RUN_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), statement)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r.run_id: r.auc for r in evj.roc_auc_by_run(spark, sf001).collect()}
    for r in evj.roc_auc_binned_by_run(spark, sf001).collect():
        if exact[r.run_id] is None:
            assert r.auc is None
        else:
            assert abs(r.auc - exact[r.run_id]) <= 0.005
