-- Missing answers, distinct values and capped capital gains in every answer of both survey files.
WITH answers AS (
  SELECT 'train' AS split, * EXCLUDE (record_id) FROM census_train
  UNION ALL
  SELECT 'test', * EXCLUDE (record_id) FROM census_test
),
texts AS (SELECT split, CAST(COLUMNS(* EXCLUDE (split)) AS VARCHAR) FROM answers),
long AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (split)))))
SELECT split, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR value = '?') / count(*) AS missing_share,
       count(DISTINCT value) FILTER (WHERE value <> '?') AS n_distinct,
       CASE WHEN column_name = 'capital_gain' THEN count(*) FILTER (WHERE value = '99999') / count(*) END AS sentinel_share
FROM long GROUP BY split, column_name
