"""DuckDB statements of what the evaluation reports return.

Each constant states one report over the ``predictions`` (and, for segments,
``applications``) tables by its definition - pairs of rows for the AUC, counts
at a threshold for the curves - independently of how the Spark jobs compute it.
The test suite runs them in DuckDB and compares the results with the jobs.
"""

# Scored test rows; the base of every test-set report below.
_TEST = """
WITH t AS (
  SELECT * FROM predictions
  WHERE split = 'test' AND y_pred_proba IS NOT NULL AND NOT isnan(y_pred_proba)
)
"""

_CONFUSION = _TEST + """,
cm AS (
  SELECT run_id,
         count(*) FILTER (WHERE y_pred_proba < 0.5 AND y_true = 0) AS tn,
         count(*) FILTER (WHERE y_pred_proba >= 0.5 AND y_true = 0) AS fp,
         count(*) FILTER (WHERE y_pred_proba < 0.5 AND y_true = 1) AS fn,
         count(*) FILTER (WHERE y_pred_proba >= 0.5 AND y_true = 1) AS tp
  FROM t GROUP BY run_id
)
"""

APPLY_THRESHOLD_SQL = """
SELECT pred_id, run_id,
       CASE WHEN y_pred_proba IS NULL THEN NULL WHEN y_pred_proba >= 0.5 THEN 1 ELSE 0 END::INTEGER AS y_pred
FROM predictions
"""

CONFUSION_MATRIX_BY_RUN_SQL = _CONFUSION + """
SELECT run_id, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp FROM cm
"""

THRESHOLD_METRICS_BY_RUN_SQL = _CONFUSION + """
SELECT run_id,
       (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM cm
"""

BALANCED_METRICS_BY_RUN_SQL = _CONFUSION + """
SELECT run_id, spec AS specificity, (rec + spec) / 2 AS balanced_accuracy
FROM (SELECT run_id,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END AS spec,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS rec
      FROM cm)
"""

# AUC by its definition: the share of (positive, negative) pairs ordered correctly, ties half.
ROC_AUC_BY_RUN_SQL = _TEST + """,
tot AS (SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS n_pos,
               count(*) FILTER (WHERE y_true = 0) AS n_neg FROM t GROUP BY run_id),
pairs AS (
  SELECT p.run_id,
         avg(CASE WHEN p.y_pred_proba > n.y_pred_proba THEN 1.0
                  WHEN p.y_pred_proba = n.y_pred_proba THEN 0.5 ELSE 0.0 END) AS auc
  FROM t p JOIN t n ON p.run_id = n.run_id AND p.y_true = 1 AND n.y_true = 0
  GROUP BY p.run_id
)
SELECT tot.run_id, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN auc END AS auc
FROM tot LEFT JOIN pairs USING (run_id)
"""

LOG_LOSS_BY_RUN_SQL = _TEST + """
SELECT run_id,
       avg(CASE WHEN y_true = 1 THEN -ln(least(greatest(y_pred_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                ELSE -ln(1 - least(greatest(y_pred_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) END)
         AS log_loss
FROM t GROUP BY run_id
"""

_AT_SCORE = _TEST + """,
s AS (SELECT DISTINCT run_id, y_pred_proba AS threshold FROM t),
tot AS (SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS n_pos,
               count(*) FILTER (WHERE y_true = 0) AS n_neg FROM t GROUP BY run_id),
ats AS (
  SELECT s.run_id, s.threshold,
         count(*) FILTER (WHERE t.y_true = 1 AND t.y_pred_proba >= s.threshold) AS tp,
         count(*) FILTER (WHERE t.y_true = 0 AND t.y_pred_proba >= s.threshold) AS fp
  FROM s JOIN t ON s.run_id = t.run_id GROUP BY s.run_id, s.threshold
)
"""

ROC_CURVE_BY_RUN_SQL = _AT_SCORE + """
SELECT ats.run_id, threshold,
       CASE WHEN n_neg > 0 THEN fp::DOUBLE / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos END AS tpr
FROM ats JOIN tot USING (run_id)
UNION ALL
SELECT run_id, 'Infinity'::DOUBLE, CASE WHEN n_neg > 0 THEN 0.0 END, CASE WHEN n_pos > 0 THEN 0.0 END FROM tot
"""

PR_CURVE_BY_RUN_SQL = _AT_SCORE + """
SELECT ats.run_id, threshold, tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos END AS recall
FROM ats JOIN tot USING (run_id)
UNION ALL
SELECT run_id, NULL::DOUBLE, 1.0, 0.0 FROM tot
"""

PR_AUC_BY_RUN_SQL = _AT_SCORE + """,
pts AS (
  SELECT ats.run_id, threshold, tp::DOUBLE / (tp + fp) AS p,
         CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos END AS r, n_pos, n_neg
  FROM ats JOIN tot USING (run_id)
  UNION ALL
  SELECT run_id, 'Infinity'::DOUBLE, 1.0, 0.0, n_pos, n_neg FROM tot
),
seq AS (
  SELECT *, lag(p) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS p0,
            lag(r) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS r0
  FROM pts
)
SELECT run_id,
       CASE WHEN max(n_pos) > 0 THEN sum(CASE WHEN p0 IS NOT NULL THEN (r - r0) * (p + p0) / 2 ELSE 0 END) END
         AS pr_auc,
       max(n_pos)::DOUBLE / (max(n_pos) + max(n_neg)) AS baseline
FROM seq GROUP BY run_id
"""

_GRID = _TEST + """,
g AS (SELECT DISTINCT run_id, i / 100 AS threshold FROM t, range(10, 100) r(i)),
gc AS (
  SELECT g.run_id, g.threshold,
         count(*) FILTER (WHERE y_pred_proba < g.threshold AND y_true = 0) AS tn,
         count(*) FILTER (WHERE y_pred_proba >= g.threshold AND y_true = 0) AS fp,
         count(*) FILTER (WHERE y_pred_proba < g.threshold AND y_true = 1) AS fn,
         count(*) FILTER (WHERE y_pred_proba >= g.threshold AND y_true = 1) AS tp
  FROM g JOIN t ON g.run_id = t.run_id GROUP BY g.run_id, g.threshold
),
gm AS (
  SELECT run_id, threshold,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
         (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
         ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END)
          + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END)) / 2 AS balanced_accuracy
  FROM gc
)
"""

THRESHOLD_SWEEP_BY_RUN_SQL = _GRID + """
SELECT run_id, threshold, precision, recall, f1, accuracy FROM gm
"""

_BEST = _GRID + """,
lng AS (
  UNPIVOT gm ON f1, precision, recall, balanced_accuracy, accuracy INTO NAME metric VALUE value
),
best AS (
  SELECT run_id, metric, arg_min(threshold, (-value, threshold)) AS t, max(value) AS v
  FROM lng GROUP BY run_id, metric
),
opt AS (
  SELECT run_id, metric, CASE WHEN v > 0 THEN t ELSE 0.5 END AS threshold,
         CASE WHEN v > 0 THEN v ELSE 0.0 END AS value
  FROM best
)
"""

OPTIMAL_THRESHOLD_BY_RUN_SQL = _BEST + """
SELECT run_id, metric, threshold, value FROM opt
"""

CLASSIFICATION_REPORT_BY_RUN_SQL = _BEST + """,
c AS (
  SELECT t.run_id,
         count(*) FILTER (WHERE y_pred_proba < o.threshold AND y_true = 0) AS tn,
         count(*) FILTER (WHERE y_pred_proba >= o.threshold AND y_true = 0) AS fp,
         count(*) FILTER (WHERE y_pred_proba < o.threshold AND y_true = 1) AS fn,
         count(*) FILTER (WHERE y_pred_proba >= o.threshold AND y_true = 1) AS tp
  FROM t JOIN opt o ON t.run_id = o.run_id AND o.metric = 'f1' GROUP BY t.run_id
),
m AS (
  SELECT run_id, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
         CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f0,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
         (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS acc
  FROM c
)
SELECT run_id, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT run_id, '1', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, acc, n::BIGINT FROM m
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM m
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n::BIGINT FROM m
"""

PREDICTION_TABLE_BY_RUN_SQL = _BEST + """
SELECT p.pred_id, p.run_id, p.app_id, p.y_true, p.y_pred_proba,
       CASE WHEN p.y_pred_proba IS NULL THEN NULL WHEN p.y_pred_proba >= 0.5 THEN 1 ELSE 0 END::INTEGER
         AS y_pred_default,
       CASE WHEN p.y_pred_proba IS NULL OR o.threshold IS NULL THEN NULL
            WHEN p.y_pred_proba >= o.threshold THEN 1 ELSE 0 END::INTEGER AS y_pred_optimal
FROM predictions p LEFT JOIN opt o ON p.run_id = o.run_id AND o.metric = 'f1'
WHERE p.split = 'test'
"""

EVALUATION_SUMMARY_BY_RUN_SQL = _BEST + """,
tot AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE y_true = 1) AS n_pos,
         count(*) FILTER (WHERE y_true = 0) AS n_neg,
         avg(CASE WHEN y_true = 1
                  THEN -ln(least(greatest(y_pred_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                  ELSE -ln(1 - least(greatest(y_pred_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
             END) AS log_loss
  FROM t GROUP BY run_id
),
pairs AS (
  SELECT p.run_id,
         avg(CASE WHEN p.y_pred_proba > n.y_pred_proba THEN 1.0
                  WHEN p.y_pred_proba = n.y_pred_proba THEN 0.5 ELSE 0.0 END) AS auc
  FROM t p JOIN t n ON p.run_id = n.run_id AND p.y_true = 1 AND n.y_true = 0
  GROUP BY p.run_id
),
th AS (
  SELECT run_id, 'default' AS threshold_kind, 0.5::DOUBLE AS threshold FROM tot
  UNION ALL SELECT run_id, 'optimal', threshold FROM opt WHERE metric = 'f1'
),
c AS (
  SELECT th.run_id, th.threshold_kind, th.threshold,
         count(*) FILTER (WHERE y_pred_proba < th.threshold AND y_true = 0) AS tn,
         count(*) FILTER (WHERE y_pred_proba >= th.threshold AND y_true = 0) AS fp,
         count(*) FILTER (WHERE y_pred_proba < th.threshold AND y_true = 1) AS fn,
         count(*) FILTER (WHERE y_pred_proba >= th.threshold AND y_true = 1) AS tp
  FROM th JOIN t ON th.run_id = t.run_id GROUP BY th.run_id, th.threshold_kind, th.threshold
),
m AS (
  SELECT *, CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS rec,
            CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END AS spec
  FROM c
)
SELECT m.run_id, threshold_kind, threshold, tot.n::BIGINT AS n_samples, tot.n_pos::BIGINT AS n_positive,
       (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       rec AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       spec AS specificity, (rec + spec) / 2 AS balanced_accuracy,
       CASE WHEN tot.n_pos > 0 AND tot.n_neg > 0 THEN pairs.auc END AS auc,
       tot.log_loss
FROM m JOIN tot ON m.run_id = tot.run_id LEFT JOIN pairs ON m.run_id = pairs.run_id
"""

SPLIT_SUMMARY_BY_RUN_SQL = """
SELECT run_id, split, count(*)::BIGINT AS n_rows,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY run_id) AS row_share,
       count(*) FILTER (WHERE y_true = 1)::BIGINT AS n_positive,
       (count(*) FILTER (WHERE y_true = 1))::DOUBLE / count(*) AS positive_share
FROM predictions GROUP BY run_id, split
"""

TRAIN_VAL_METRICS_BY_RUN_SQL = """
WITH t AS (
  SELECT * FROM predictions
  WHERE split IN ('train', 'validation') AND y_pred_proba IS NOT NULL AND NOT isnan(y_pred_proba)
),
cm AS (
  SELECT run_id, split,
         count(*) FILTER (WHERE y_pred_proba < 0.5 AND y_true = 0) AS tn,
         count(*) FILTER (WHERE y_pred_proba >= 0.5 AND y_true = 0) AS fp,
         count(*) FILTER (WHERE y_pred_proba < 0.5 AND y_true = 1) AS fn,
         count(*) FILTER (WHERE y_pred_proba >= 0.5 AND y_true = 1) AS tp
  FROM t GROUP BY run_id, split
),
pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS p,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS r
  FROM cm
),
pairs AS (
  SELECT p.run_id, p.split,
         avg(CASE WHEN p.y_pred_proba > n.y_pred_proba THEN 1.0
                  WHEN p.y_pred_proba = n.y_pred_proba THEN 0.5 ELSE 0.0 END) AS auc
  FROM t p JOIN t n ON p.run_id = n.run_id AND p.split = n.split AND p.y_true = 1 AND n.y_true = 0
  GROUP BY p.run_id, p.split
)
SELECT pr.run_id, pr.split, (tn + fp + fn + tp)::BIGINT AS n_rows,
       (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS accuracy, p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN pairs.auc END AS auc
FROM pr LEFT JOIN pairs ON pr.run_id = pairs.run_id AND pr.split = pairs.split
"""

SEGMENT_AUC_BY_RUN_SQL = _TEST + """,
a AS (SELECT DISTINCT app_id, purpose FROM applications),
r AS (SELECT t.*, a.purpose FROM t JOIN a USING (app_id)),
tot AS (SELECT run_id, purpose, count(*) AS n_rows, count(*) FILTER (WHERE y_true = 1) AS n_pos,
               count(*) FILTER (WHERE y_true = 0) AS n_neg
        FROM r GROUP BY run_id, purpose),
pairs AS (
  SELECT p.run_id, p.purpose,
         avg(CASE WHEN p.y_pred_proba > n.y_pred_proba THEN 1.0
                  WHEN p.y_pred_proba = n.y_pred_proba THEN 0.5 ELSE 0.0 END) AS auc
  FROM r p JOIN r n ON p.run_id = n.run_id AND p.purpose IS NOT DISTINCT FROM n.purpose
                   AND p.y_true = 1 AND n.y_true = 0
  GROUP BY p.run_id, p.purpose
)
SELECT tot.run_id, tot.purpose, n_rows::BIGINT AS n_rows, n_pos::BIGINT AS n_pos,
       n_pos::DOUBLE / n_rows AS default_rate,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN pairs.auc END AS auc
FROM tot LEFT JOIN pairs ON tot.run_id = pairs.run_id AND tot.purpose IS NOT DISTINCT FROM pairs.purpose
"""
