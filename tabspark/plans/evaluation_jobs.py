"""Evaluation reports over the ``predictions`` table, one row per model run.

Each job reads the table folder, keeps the rows it evaluates and hands them to
``operators.evaluation``. Test-set jobs use rows with split 'test' and a score;
repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..sources.tables import read_table

RUN = ["run_id"]


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def test_predictions(spark: SparkSession, tables_dir: str, scored_only: bool = True) -> DataFrame:
    df = _predictions(spark, tables_dir).where(F.col("split") == "test")
    return ev.scored_rows(df) if scored_only else df


def apply_threshold_to_predictions(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted label of every prediction row, all splits; null score gives null."""
    df = _predictions(spark, tables_dir)
    return df.select("pred_id", "run_id", ev.predicted("y_pred_proba", threshold).alias("y_pred"))


def confusion_matrix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(test_predictions(spark, tables_dir), RUN)


def threshold_metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.threshold_metrics(test_predictions(spark, tables_dir), RUN)


def balanced_metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.balanced_metrics(test_predictions(spark, tables_dir), RUN)


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(test_predictions(spark, tables_dir), RUN)


def roc_auc_binned_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc_binned(test_predictions(spark, tables_dir), RUN)


def log_loss_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.log_loss(test_predictions(spark, tables_dir), RUN)


def roc_curve_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(test_predictions(spark, tables_dir), RUN)


def pr_curve_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.pr_curve(test_predictions(spark, tables_dir), RUN)


def pr_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.pr_auc(test_predictions(spark, tables_dir), RUN)


def threshold_sweep_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.threshold_sweep(test_predictions(spark, tables_dir), RUN)


def optimal_threshold_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.optimal_thresholds(test_predictions(spark, tables_dir), RUN)


def classification_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(test_predictions(spark, tables_dir), RUN)


def prediction_table_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test prediction with its labels at 0.5 and at the run's F1-optimal threshold."""
    test = test_predictions(spark, tables_dir, scored_only=False)
    thresholds = ev.f1_thresholds(ev.scored_rows(test), RUN)
    table = ev.prediction_table(test, RUN, thresholds=thresholds)
    return table.select("pred_id", "run_id", "app_id", "y_true", "y_pred_proba",
                        "y_pred_default", "y_pred_optimal")


def evaluation_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.evaluation_summary(test_predictions(spark, tables_dir), RUN)


def split_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, row share, positives and positive share per run and split; null scores included."""
    df = _predictions(spark, tables_dir)
    per = df.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("y_true") == 1).alias("n_positive"))
    run_total = per.groupBy("run_id").agg(F.sum("n_rows").alias("__run_rows"))
    out = per.join(run_total, "run_id")
    return out.select(
        "run_id", "split", "n_rows",
        (F.col("n_rows") / F.col("__run_rows")).alias("row_share"), "n_positive",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_share"))


def train_val_metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC per run on train and validation rows at 0.5."""
    df = ev.scored_rows(_predictions(spark, tables_dir).where(F.col("split").isin("train", "validation")))
    return ev.metrics_with_auc(df, ["run_id", "split"])


def segment_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test AUC and default rate per run and loan purpose.

    Each application contributes its purpose once (copies share an app_id), and
    predictions of unknown applications are dropped by the inner join.
    """
    test = test_predictions(spark, tables_dir)
    purposes = read_table(spark, tables_dir, "applications").select("app_id", "purpose").dropDuplicates(["app_id"])
    rows = test.join(purposes, "app_id")
    g = ["run_id", "purpose"]
    auc = ev.roc_auc(rows, g)
    return auc.select(
        "run_id", "purpose", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "n_pos",
        (F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))).alias("default_rate"), "auc")
