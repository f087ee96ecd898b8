"""DuckDB statements of the fitted encoders, scalers and selector scores over ``applications``."""

_CATS = """
WITH lng AS (
  SELECT feature, value, target FROM (
    SELECT home_ownership, purpose, education, marital_status, branch_code, target FROM applications)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (home_ownership, purpose, education, marital_status, branch_code))
)
"""

_FREQ = _CATS + """,
c AS (SELECT feature, value, count(*) AS n FROM lng WHERE value IS NOT NULL GROUP BY feature, value),
r AS (SELECT *, sum(n) OVER (PARTITION BY feature ORDER BY n DESC, value ROWS UNBOUNDED PRECEDING)::DOUBLE
                  / sum(n) OVER (PARTITION BY feature) <= 0.995 AS frequent FROM c),
rare AS (SELECT feature, coalesce(avg(n) FILTER (WHERE NOT frequent), 0.0) AS m FROM r GROUP BY feature),
tbl AS (
  SELECT r.feature, r.value, r.n::BIGINT AS n, CASE WHEN frequent THEN n::DOUBLE ELSE rare.m END AS encoded
  FROM r JOIN rare USING (feature)
  UNION ALL SELECT feature, NULL, NULL, m FROM rare
)
"""

ENCODE_FREQUENCY_SQL = _FREQ + "SELECT feature, value, n, encoded FROM tbl"

FEATURE_STATE_IO_SQL = _FREQ + """
SELECT a.app_id,
  coalesce((SELECT encoded FROM tbl WHERE feature = 'home_ownership' AND value = a.home_ownership),
           (SELECT encoded FROM tbl WHERE feature = 'home_ownership' AND value IS NULL)) AS home_ownership_encoded,
  coalesce((SELECT encoded FROM tbl WHERE feature = 'purpose' AND value = a.purpose),
           (SELECT encoded FROM tbl WHERE feature = 'purpose' AND value IS NULL)) AS purpose_encoded,
  coalesce((SELECT encoded FROM tbl WHERE feature = 'education' AND value = a.education),
           (SELECT encoded FROM tbl WHERE feature = 'education' AND value IS NULL)) AS education_encoded,
  coalesce((SELECT encoded FROM tbl WHERE feature = 'marital_status' AND value = a.marital_status),
           (SELECT encoded FROM tbl WHERE feature = 'marital_status' AND value IS NULL)) AS marital_status_encoded,
  coalesce((SELECT encoded FROM tbl WHERE feature = 'branch_code' AND value = a.branch_code),
           (SELECT encoded FROM tbl WHERE feature = 'branch_code' AND value IS NULL)) AS branch_code_encoded
FROM applications a
"""

ENCODE_TARGET_SQL = _CATS + """
SELECT feature, value, count(*)::BIGINT AS n, avg(target) AS encoded FROM lng WHERE value IS NOT NULL
GROUP BY feature, value
UNION ALL
SELECT f.feature, NULL, NULL, (SELECT avg(target) FROM applications)
FROM (SELECT DISTINCT feature FROM lng) f
"""

ENCODE_ONE_HOT_SQL = _CATS + """,
v AS (SELECT DISTINCT feature, value FROM lng WHERE value IS NOT NULL),
o AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value)::INTEGER AS ordinal,
             feature || '_' || value AS output_column FROM v)
SELECT feature, value, ordinal, output_column,
       count(*) OVER (PARTITION BY feature, lower(output_column)) > 1 AS collides
FROM o
"""

_NUMS = """
WITH a AS (
  SELECT app_id,
    CASE WHEN isnan(age::DOUBLE) OR isinf(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS age,
    CASE WHEN isnan(disbursement) OR isinf(disbursement) THEN NULL ELSE disbursement END AS disbursement,
    CASE WHEN isnan(income) OR isinf(income) THEN NULL ELSE income END AS income,
    CASE WHEN isnan(credit_score) OR isinf(credit_score) THEN NULL ELSE credit_score END AS credit_score,
    CASE WHEN isnan(employment_length) OR isinf(employment_length) THEN NULL ELSE employment_length END
      AS employment_length,
    target
  FROM applications
)
"""


def _scaled(center: str, spread: str) -> str:
    cols = ["age", "disbursement", "income", "credit_score", "employment_length"]
    stats = ",\n".join(f"{center.format(c=c)} AS c_{c}, {spread.format(c=c)} AS s_{c}" for c in cols)
    out = ", ".join(f"(a.{c} - c_{c}) / CASE WHEN coalesce(s_{c}, 0) = 0 THEN 1 ELSE s_{c} END AS {c}" for c in cols)
    return _NUMS + f", st AS (SELECT {stats} FROM a)\nSELECT a.app_id, {out} FROM a, st"


SCALE_STANDARD_SQL = _scaled("avg({c})", "stddev_pop({c})")
SCALE_MINMAX_SQL = _scaled("min({c})", "max({c}) - min({c})")
SCALE_ROBUST_SQL = _scaled("quantile_cont({c}, 0.5)", "quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)")

_NUM_LONG = _NUMS + """,
lng AS (
  SELECT feature, x, target FROM (SELECT age, disbursement, income, credit_score, employment_length, target FROM a)
  UNPIVOT (x FOR feature IN (age, disbursement, income, credit_score, employment_length))
)
"""

SELECT_ANOVA_SQL = _NUM_LONG + """,
g AS (SELECT feature, target, count(*) AS n, avg(x) AS m, var_pop(x) AS v FROM lng GROUP BY feature, target),
t AS (SELECT feature, sum(n) AS n_all, count(*) AS k, sum(n * m) / sum(n) AS m_all FROM g GROUP BY feature),
f AS (
  SELECT g.feature,
         CASE WHEN k >= 2 AND n_all > k AND sum(n * v) > 0
              THEN (sum(n * (m - m_all) * (m - m_all)) / (k - 1)) / (sum(n * v) / (n_all - k)) END AS f_stat
  FROM g JOIN t USING (feature) GROUP BY g.feature, k, n_all
)
SELECT feature, f_stat, row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature)::INTEGER AS rank,
       row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature) <= 100 AS selected
FROM f
"""

SELECT_MUTUAL_INFO_SQL = _NUM_LONG + """,
q AS (SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM lng GROUP BY feature),
b AS (SELECT l.feature, l.target, len(list_filter(q.cuts, lambda c: c < l.x)) AS bin FROM lng l JOIN q USING (feature)),
j AS (SELECT feature, bin, target, count(*) AS nby FROM b GROUP BY ALL),
m AS (
  SELECT feature, sum(nby::DOUBLE / n * ln(nby::DOUBLE * n / (nb * ny))) AS mi
  FROM (SELECT *, sum(nby) OVER (PARTITION BY feature, bin) AS nb, sum(nby) OVER (PARTITION BY feature, target) AS ny,
               sum(nby) OVER (PARTITION BY feature) AS n FROM j)
  GROUP BY feature
)
SELECT feature, mi, row_number() OVER (ORDER BY mi DESC NULLS LAST, feature)::INTEGER AS rank,
       row_number() OVER (ORDER BY mi DESC NULLS LAST, feature) <= 100 AS selected
FROM m
"""
