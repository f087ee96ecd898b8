"""DuckDB statements of what the application checks, filters and profiles return.

They restate each report from its definition over the ``applications`` view;
the test suite compares them with the Spark jobs.
"""

# The table with NaN read as null in every floating column.
_A = """
WITH a AS (
  SELECT app_id, the_date, abs_customer, age,
         CASE WHEN isnan(disbursement) THEN NULL ELSE disbursement END AS disbursement,
         CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
         CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END AS credit_score,
         CASE WHEN isnan(employment_length) THEN NULL ELSE employment_length END AS employment_length,
         home_ownership, purpose, education, marital_status, branch_code,
         CASE WHEN isnan(mostly_null) THEN NULL ELSE mostly_null END AS mostly_null,
         near_constant, comment, received_at, target
  FROM applications
)
"""

# Every column as text, one row per (column, row) - for per-column profiles.
_LONG = _A + """,
lng AS (
  SELECT column_name, value FROM (SELECT CAST(app_id AS VARCHAR) AS app_id, the_date, abs_customer,
                    CAST(age AS VARCHAR) AS age, CAST(disbursement AS VARCHAR) AS disbursement,
                    CAST(income AS VARCHAR) AS income, CAST(credit_score AS VARCHAR) AS credit_score,
                    CAST(employment_length AS VARCHAR) AS employment_length, home_ownership, purpose,
                    education, marital_status, branch_code, CAST(mostly_null AS VARCHAR) AS mostly_null,
                    near_constant, comment, CAST(received_at AS VARCHAR) AS received_at,
                    CAST(target AS VARCHAR) AS target FROM a)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
"""

_PARSED_DATE = """
CASE WHEN regexp_full_match(the_date, '\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?)?')
     THEN TRY_CAST(replace(the_date, 'T', ' ') AS TIMESTAMP) END
"""

CHECK_BINARY_TARGET_SQL = """
SELECT count(*) FILTER (WHERE target = 0)::BIGINT AS n_zero,
       count(*) FILTER (WHERE target = 1)::BIGINT AS n_one,
       count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1))::BIGINT AS n_other,
       (count(*) FILTER (WHERE target = 0) > 0 AND count(*) FILTER (WHERE target = 1) > 0
        AND count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1)) = 0) AS passed
FROM applications
"""

CHECK_DATES_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE the_date IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE the_date IS NOT NULL AND (""" + _PARSED_DATE + """) IS NULL)::BIGINT AS n_unparseable,
       count(*) FILTER (WHERE the_date IS NOT NULL AND (""" + _PARSED_DATE + """) IS NULL) = 0 AS passed
FROM applications
"""

CHECK_DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'app_id' AS column_name, CAST(app_id AS VARCHAR) AS v FROM applications
  UNION ALL SELECT 'abs_customer', abs_customer FROM applications
),
c AS (SELECT column_name, v, count(*) AS n FROM k GROUP BY column_name, v)
SELECT column_name, (sum(n) - count(*))::BIGINT AS n_duplicates,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS n_keys_repeated, 'warning' AS severity
FROM c GROUP BY column_name
"""

CHECK_DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT count(*) AS n FROM applications GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT sum(n)::BIGINT AS n_rows, (sum(n) - count(*))::BIGINT AS n_duplicate_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS n_repeated_groups
FROM g
""".replace("ALL_COLUMNS_PLACEHOLDER", "app_id, the_date, abs_customer, age, disbursement, income, credit_score, "
            "employment_length, home_ownership, purpose, education, marital_status, branch_code, mostly_null, "
            "near_constant, comment, received_at, target")

CHECK_INFINITE_SQL = """
WITH c AS (
  SELECT 'disbursement' AS column_name, count(*) FILTER (WHERE disbursement = 'Infinity'::DOUBLE) AS p,
         count(*) FILTER (WHERE disbursement = '-Infinity'::DOUBLE) AS n FROM applications
  UNION ALL SELECT 'income', count(*) FILTER (WHERE income = 'Infinity'::DOUBLE),
         count(*) FILTER (WHERE income = '-Infinity'::DOUBLE) FROM applications
  UNION ALL SELECT 'credit_score', count(*) FILTER (WHERE credit_score = 'Infinity'::DOUBLE),
         count(*) FILTER (WHERE credit_score = '-Infinity'::DOUBLE) FROM applications
  UNION ALL SELECT 'employment_length', count(*) FILTER (WHERE employment_length = 'Infinity'::DOUBLE),
         count(*) FILTER (WHERE employment_length = '-Infinity'::DOUBLE) FROM applications
  UNION ALL SELECT 'mostly_null', count(*) FILTER (WHERE mostly_null = 'Infinity'::DOUBLE),
         count(*) FILTER (WHERE mostly_null = '-Infinity'::DOUBLE) FROM applications
)
SELECT column_name, p::BIGINT AS n_pos_inf, n::BIGINT AS n_neg_inf FROM c WHERE p > 0 OR n > 0
"""

NULL_PROFILE_SQL = _LONG + """
SELECT column_name, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) AS null_share,
       count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) > 0.95 AS over_limit
FROM lng GROUP BY column_name
"""

CLASS_BALANCE_SQL = """
SELECT target, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM applications GROUP BY target
"""

DATASET_PROFILE_SQL = """
WITH cols AS (
  SELECT column_name, ordinal_position::INTEGER AS position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
           AS data_type
  FROM information_schema.columns WHERE table_name = 'applications'
),
raw AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_null
  FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM applications)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE target = 0) AS t0,
               count(*) FILTER (WHERE target = 1) AS t1 FROM applications)
SELECT cols.column_name, position, data_type, coalesce(raw.n_null, tot.n)::BIGINT AS n_null,
       tot.n::BIGINT AS n_rows, (SELECT count(*) FROM cols)::INTEGER AS n_columns,
       tot.t0::BIGINT AS n_target_0, tot.t1::BIGINT AS n_target_1
FROM cols LEFT JOIN raw USING (column_name), tot
"""

FILTER_MAX_DATE_SQL = """
SELECT * FROM applications WHERE (""" + _PARSED_DATE + """) <= TIMESTAMP '2024-07-31 00:00:00'
"""

FILTER_MIN_AMOUNT_SQL = """
SELECT app_id, disbursement FROM applications WHERE disbursement > 500 AND NOT isnan(disbursement)
"""

FILTER_MIN_AGE_SQL = """
SELECT app_id, age FROM applications WHERE age >= 18
"""

FILTER_FUNNEL_SQL = """
WITH c AS (
  SELECT count(*) AS s0,
         count(*) FILTER (WHERE d) AS s1,
         count(*) FILTER (WHERE d AND m) AS s2,
         count(*) FILTER (WHERE d AND m AND g) AS s3
  FROM (SELECT coalesce((""" + _PARSED_DATE + """) <= TIMESTAMP '2024-07-31 00:00:00', false) AS d,
               coalesce(disbursement > 500 AND NOT isnan(disbursement), false) AS m,
               coalesce(age >= 18, false) AS g FROM applications)
)
SELECT 0 AS step, 'input' AS filter_name, s0::BIGINT AS rows_left, 0::BIGINT AS rows_removed, 1.0 AS share_left FROM c
UNION ALL SELECT 1, 'max_date', s1, s0 - s1, s1 / s0 FROM c
UNION ALL SELECT 2, 'min_disbursement', s2, s1 - s2, s2 / s0 FROM c
UNION ALL SELECT 3, 'min_age', s3, s2 - s3, s3 / s0 FROM c
"""

DROP_SPARSE_COLUMNS_SQL = _LONG + """
SELECT column_name, count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) AS null_share,
       (count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) > 0.95
        AND column_name NOT IN ('target', 'the_date', 'abs_customer')) AS dropped
FROM lng GROUP BY column_name
"""

_VALUE_COUNTS = _LONG + """,
vc AS (SELECT column_name, value, count(*) AS n FROM lng WHERE value IS NOT NULL GROUP BY column_name, value),
names AS (SELECT DISTINCT column_name FROM lng),
prof AS (
  SELECT names.column_name, coalesce(count(vc.value), 0) AS n_distinct, sum(vc.n) AS n_non_null, max(vc.n) AS top_n
  FROM names LEFT JOIN vc USING (column_name) GROUP BY names.column_name
)
"""

DROP_NEAR_CONSTANT_COLUMNS_SQL = _VALUE_COUNTS + """
SELECT column_name, n_distinct::BIGINT AS n_distinct,
       CASE WHEN n_non_null > 0 THEN top_n::DOUBLE / n_non_null END AS top_share,
       (column_name NOT IN ('target', 'the_date', 'abs_customer')
        AND (n_distinct <= 1 OR coalesce(top_n::DOUBLE / n_non_null > 0.99, false))) AS dropped
FROM prof
"""

INFER_FEATURE_TYPES_SQL = _VALUE_COUNTS + """
SELECT column_name,
       CASE WHEN column_name IN ('home_ownership', 'purpose', 'education', 'marital_status', 'branch_code',
                                 'near_constant', 'comment') OR n_distinct < 20
            THEN 'categorical' ELSE 'numerical' END AS kind,
       n_distinct::BIGINT AS n_distinct
FROM prof WHERE column_name NOT IN ('target', 'the_date', 'abs_customer')
"""

ASSIGN_ROW_KEY_SQL = """
SELECT abs_customer AS row_key, * EXCLUDE (abs_customer) FROM applications
"""

# Default rate of each 50-point credit-score band among eligible rows, scored against the label.
SCORE_BAND_AUC_SQL = """
WITH e AS (
  SELECT target, floor(CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END / 50) AS band
  FROM applications
  WHERE (""" + _PARSED_DATE + """) <= TIMESTAMP '2024-07-31 00:00:00'
    AND disbursement > 500 AND NOT isnan(disbursement) AND age >= 18
),
r AS (SELECT band, avg(target) AS rate FROM e WHERE band IS NOT NULL GROUP BY band),
s AS (SELECT e.target, coalesce(r.rate, (SELECT avg(target) FROM e)) AS score FROM e LEFT JOIN r USING (band)),
c AS (SELECT score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
      FROM s GROUP BY score),
k AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS neg_lt FROM c)
SELECT (SELECT count(*) FROM e)::BIGINT AS n_rows, (SELECT count(*) FILTER (WHERE target = 1) FROM e)::BIGINT AS n_pos,
       (SELECT count(DISTINCT band) FROM e)::BIGINT AS n_bands,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_lt + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM k
"""

# Default rate per arrival month and 50-point credit-score band, all rows.
BAND_RATE_BY_MONTH_SQL = """
SELECT date_trunc('month', received_at)::DATE AS month,
       floor(CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END / 50)::BIGINT AS band,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE target = 1)::BIGINT AS n_pos,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS default_rate
FROM applications GROUP BY ALL
"""

# Missing shares above 0.95, infinities, repeated rows and repeated keys, with one validity flag.
QUALITY_REPORT_SQL = _LONG + """,
miss AS (
  SELECT 'high_missing' AS kind, column_name, 'warning' AS severity,
         count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) AS value
  FROM lng GROUP BY column_name HAVING count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) > 0.95
),
inf AS (""" + CHECK_INFINITE_SQL + """),
dup AS (""" + CHECK_DUPLICATE_ROWS_SQL + """),
keys AS (""" + CHECK_DUPLICATE_KEYS_SQL + """),
f AS (
  SELECT * FROM miss
  UNION ALL SELECT 'infinite', column_name, 'error', (n_pos_inf + n_neg_inf)::DOUBLE FROM inf
  UNION ALL SELECT 'duplicate_rows', NULL, 'warning', n_duplicate_rows::DOUBLE FROM dup WHERE n_duplicate_rows > 0
  UNION ALL SELECT 'duplicate_key', column_name, 'warning', n_duplicates::DOUBLE FROM keys WHERE n_duplicates > 0
),
g AS (SELECT * FROM f UNION ALL SELECT 'none', NULL, 'info', 0.0 WHERE NOT EXISTS (SELECT 1 FROM f))
SELECT kind, column_name, severity, value,
       NOT EXISTS (SELECT 1 FROM g WHERE severity = 'error') AS is_valid
FROM g
"""

# Daily quality counts by arrival day over the whole table (the final state of the daily stream).
QUALITY_BY_DAY_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE the_date IS NULL)::BIGINT AS n_null_date,
       count(*) FILTER (WHERE disbursement IS NULL OR isnan(disbursement) OR disbursement <= 500)::BIGINT
         AS n_bad_amount,
       count(*) FILTER (WHERE age IS NULL OR age < 18)::BIGINT AS n_underage,
       count(*) FILTER (WHERE isinf(income))::BIGINT AS n_infinite_income,
       (count(*) - count(DISTINCT app_id))::BIGINT AS n_repeat_ids
FROM applications GROUP BY ALL
"""
