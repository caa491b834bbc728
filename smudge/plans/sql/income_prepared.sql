-- Income rows after the workclass exclusion, with the named-group flag.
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
)
SELECT record_id, split, income_label, COALESCE(race = 'White', false) AS group_white
FROM prepared
