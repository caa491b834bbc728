-- Frequency of every non-missing categorical answer, per split.
WITH census AS (
  SELECT record_id, 'train' AS split, age, NULLIF(workclass, '?') AS workclass, NULLIF(education, '?') AS education,
         education_num, NULLIF(occupation, '?') AS occupation, NULLIF(marital_status, '?') AS marital_status,
         NULLIF(relationship, '?') AS relationship, NULLIF(race, '?') AS race, NULLIF(sex, '?') AS sex,
         capital_gain, capital_loss, hours_per_week, NULLIF(native_country, '?') AS native_country,
         CASE WHEN income_per_year IN ('>50K', '>50K.') THEN 1 WHEN income_per_year IN ('<=50K', '<=50K.') THEN 0 END AS income_label
  FROM census_train
  UNION ALL
  SELECT record_id, 'test' AS split, age, NULLIF(workclass, '?'), NULLIF(education, '?'),
         education_num, NULLIF(occupation, '?'), NULLIF(marital_status, '?'),
         NULLIF(relationship, '?'), NULLIF(race, '?'), NULLIF(sex, '?'),
         capital_gain, capital_loss, hours_per_week, NULLIF(native_country, '?'),
         CASE WHEN income_per_year IN ('>50K', '>50K.') THEN 1 WHEN income_per_year IN ('<=50K', '<=50K.') THEN 0 END
  FROM census_test
),
prepared AS (
  SELECT * FROM census WHERE workclass IS NULL OR workclass NOT IN ('Federal-gov', 'State-gov')
),
stacked AS (
  SELECT split, 'workclass' AS column_name, workclass AS value FROM census
  UNION ALL SELECT split, 'education', education FROM census
  UNION ALL SELECT split, 'marital_status', marital_status FROM census
  UNION ALL SELECT split, 'occupation', occupation FROM census
  UNION ALL SELECT split, 'relationship', relationship FROM census
  UNION ALL SELECT split, 'race', race FROM census
  UNION ALL SELECT split, 'sex', sex FROM census
  UNION ALL SELECT split, 'native_country', native_country FROM census
)
SELECT split, column_name, value, count(*) AS n
FROM stacked WHERE value IS NOT NULL
GROUP BY split, column_name, value
