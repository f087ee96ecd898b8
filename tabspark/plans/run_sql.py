"""DuckDB statements of the tracker reports over ``runs``, ``run_params`` and ``run_metrics``."""

_FINITE = """
WITH pts AS (
  SELECT DISTINCT run_id, name, value, step, logged_at FROM run_metrics
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
)
"""

_LATEST = _FINITE + """,
latest AS (
  SELECT run_id, name, arg_max(value, (step, logged_at, value)) AS value,
         arg_max(step, (step, logged_at, value)) AS step,
         arg_max(logged_at, (step, logged_at, value)) AS logged_at, count(*) AS n_points
  FROM pts GROUP BY run_id, name
)
"""

RUN_METRIC_LATEST_SQL = _LATEST + """
SELECT run_id, name, value, step, logged_at, n_points::BIGINT AS n_points FROM latest
"""

RUN_LOG_SQL = _FINITE + """
SELECT run_id, name, value, step, logged_at FROM pts
"""

BEST_RUN_SQL = _LATEST + """,
r AS (SELECT runs.*, latest.value AS v FROM runs LEFT JOIN latest ON runs.run_id = latest.run_id
      AND latest.name = 'val_auc'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY v DESC NULLS LAST, run_id) AS rn FROM r)
SELECT experiment, run_id, run_name, status, v AS val_auc FROM ranked WHERE rn = 1
"""

COMPARE_RUNS_SQL = _LATEST + """
SELECT r.run_id, r.run_name, r.status, r.start_time, r.end_time, r.end_time - r.start_time AS duration_ms,
       (SELECT value FROM latest l WHERE l.run_id = r.run_id AND l.name = 'val_auc') AS metric_val_auc,
       (SELECT value FROM latest l WHERE l.run_id = r.run_id AND l.name = 'test_auc') AS metric_test_auc,
       (SELECT value FROM latest l WHERE l.run_id = r.run_id AND l.name = 'test_log_loss') AS metric_test_log_loss
FROM runs r
"""

CV_SUMMARY_FROM_LOG_SQL = _FINITE + """,
f AS (SELECT run_id, step, arg_max(value, (logged_at, value)) AS v FROM pts WHERE name = 'cv_fold_auc'
      GROUP BY run_id, step)
SELECT run_id, count(*)::BIGINT AS n_folds, avg(v) AS mean_auc, stddev_pop(v) AS std_auc FROM f GROUP BY run_id
"""

RUN_PARAMS_WIDE_SQL = """
WITH p AS (SELECT run_id, key, max(value) AS value FROM run_params WHERE kind = 'param' GROUP BY run_id, key),
t AS (SELECT run_id, value AS model_type FROM p WHERE key = 'model.type')
SELECT r.run_id, r.experiment, t.model_type,
       TRY_CAST((SELECT value FROM p WHERE p.run_id = r.run_id
                 AND p.key = 'model.hyperparameters.' || t.model_type || '.learning_rate') AS DOUBLE) AS learning_rate,
       coalesce(TRY_CAST((SELECT value FROM p WHERE p.run_id = r.run_id
                          AND p.key = 'model.hyperparameters.' || t.model_type || '.iterations') AS INTEGER),
                TRY_CAST((SELECT value FROM p WHERE p.run_id = r.run_id
                          AND p.key = 'model.hyperparameters.' || t.model_type || '.n_estimators') AS INTEGER))
         AS n_rounds,
       TRY_CAST((SELECT value FROM p WHERE p.run_id = r.run_id
                 AND p.key = 'model.hyperparameters.' || t.model_type || '.max_depth') AS INTEGER) AS max_depth,
       (SELECT value FROM p WHERE p.run_id = r.run_id AND p.key = 'features.categorical_encoding.method') AS encoding,
       (SELECT value FROM p WHERE p.run_id = r.run_id AND p.key = 'features.numerical_scaling.method') AS scaling,
       TRY_CAST((SELECT value FROM p WHERE p.run_id = r.run_id
                 AND p.key = 'features.feature_selection.top_k') AS INTEGER) AS top_k,
       CASE (SELECT value FROM p WHERE p.run_id = r.run_id AND p.key = 'training.enable_cross_validation')
            WHEN 'True' THEN true WHEN 'False' THEN false END AS cv_enabled,
       (SELECT count(*) FROM p WHERE p.run_id = r.run_id)::INTEGER AS n_params
FROM runs r LEFT JOIN t ON r.run_id = t.run_id
"""
