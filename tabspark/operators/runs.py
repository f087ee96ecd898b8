"""Experiment-tracking tables: runs, their parameters and logged metric points.

The tracker's store is three tables: ``runs`` (one row per run),
``run_params`` (dotted-key parameters and tags) and ``run_metrics`` (metric
points by step). Everything here is ordinary grouping over those tables, so it
scales with the number of points, not with a client looping over runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import INF

POINT_COLUMNS = ["run_id", "name", "value", "step", "logged_at"]


def finite(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_points(metrics: DataFrame) -> DataFrame:
    """Metric points with a finite value, each distinct point once."""
    return metrics.where(finite("value")).select(*POINT_COLUMNS).dropDuplicates(POINT_COLUMNS)


def new_points(points: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Finite points not yet in the store; appending them makes a rerun add nothing."""
    fresh = finite_points(points)
    if stored is None:
        return fresh
    return fresh.join(stored.select(*POINT_COLUMNS), POINT_COLUMNS, "left_anti")


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """(run_id, name, value, step, logged_at, n_points): each run's latest finite point per metric.

    Latest means highest step, then latest logged_at, then highest value.
    n_points counts distinct finite (value, step, logged_at) points. One
    partially aggregated group-by; no window over a run's history.
    """
    pts = finite_points(metrics)
    agg = pts.groupBy("run_id", "name").agg(
        F.max(F.struct("step", "logged_at", "value")).alias("__l"), F.count(F.lit(1)).alias("n_points"))
    return agg.select("run_id", "name", F.col("__l.value").alias("value"), F.col("__l.step").alias("step"),
                      F.col("__l.logged_at").alias("logged_at"), "n_points")


def best_runs(runs: DataFrame, metrics: DataFrame, metric: str = "val_auc", ascending: bool = False) -> DataFrame:
    """The top run of each experiment by its latest finite value of ``metric``.

    Runs without a value rank last; ties go to the smaller run id. An
    aggregate of a sortable struct picks the winner, so an experiment holding
    most runs is still reduced on the map side.
    """
    latest = latest_metrics(metrics.where(F.col("name") == metric)).select("run_id", F.col("value").alias("__v"))
    r = runs.join(latest, "run_id", "left")
    order_value = F.col("__v") if ascending else -F.col("__v")
    key = F.struct(F.col("__v").isNull().alias("missing"), order_value.alias("v"), F.col("run_id").alias("id"),
                   "run_name", "status", F.col("__v").alias("value"))
    best = r.groupBy("experiment").agg(F.min(key).alias("__b"))
    return best.select("experiment", F.col("__b.id").alias("run_id"), F.col("__b.run_name").alias("run_name"),
                       F.col("__b.status").alias("status"), F.col("__b.value").alias(metric))


def compare_runs(runs: DataFrame, metrics: DataFrame, names=("val_auc", "test_auc", "test_log_loss"),
                 run_ids: list[str] | None = None) -> DataFrame:
    """One row per run with times, duration and its latest value of each named metric (null when absent)."""
    names = list(names)
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(run_ids))
    latest = latest_metrics(metrics.where(F.col("name").isin(names)))
    wide = latest.groupBy("run_id").pivot("name", names).agg(F.first("value"))
    out = runs.join(wide, "run_id", "left")
    return out.select(
        "run_id", "run_name", "status", "start_time", "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration_ms"),
        *[F.col(f"`{n}`").cast("double").alias(f"metric_{n}") for n in names])


def _bool_text(c: Column) -> Column:
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def params_wide(runs: DataFrame, params: DataFrame) -> DataFrame:
    """One row per run with its main model and feature settings as typed columns.

    Parameters of a run are folded into one map (a run logs a bounded set of
    keys); model-specific keys are looked up under the run's own model type.
    """
    p = params.where(F.col("kind") == "param").groupBy("run_id", "key").agg(F.max("value").alias("value"))
    per_run = p.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("__m"),
        F.count(F.lit(1)).alias("n_params"))
    m = F.col("__m")
    model_type = m.getItem("model.type")

    def hyper(name: str) -> Column:
        return F.element_at(m, F.concat(F.lit("model.hyperparameters."), model_type, F.lit(f".{name}")))

    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id", "experiment", model_type.alias("model_type"),
        hyper("learning_rate").try_cast("double").alias("learning_rate"),
        F.coalesce(hyper("iterations").try_cast("int"), hyper("n_estimators").try_cast("int")).alias("n_rounds"),
        hyper("max_depth").try_cast("int").alias("max_depth"),
        m.getItem("features.categorical_encoding.method").alias("encoding"),
        m.getItem("features.numerical_scaling.method").alias("scaling"),
        m.getItem("features.feature_selection.top_k").try_cast("int").alias("top_k"),
        _bool_text(m.getItem("training.enable_cross_validation")).alias("cv_enabled"),
        F.coalesce(F.col("n_params"), F.lit(0)).cast("int").alias("n_params"))


def cv_summary(metrics: DataFrame, name: str = "cv_fold_auc") -> DataFrame:
    """(run_id, n_folds, mean_auc, std_auc) over each run's latest finite value per fold (the step)."""
    pts = finite_points(metrics.where(F.col("name") == name))
    per_fold = pts.groupBy("run_id", "step").agg(F.max(F.struct("logged_at", "value")).alias("__l"))
    return per_fold.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("__l.value").alias("mean_auc"),
        F.stddev_pop("__l.value").alias("std_auc"))
