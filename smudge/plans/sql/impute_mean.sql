-- Missing numeric answers filled with the training mean.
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
imputed AS (
  SELECT p.record_id, p.split,
         COALESCE(CAST(p.age AS DOUBLE), m.age) AS age,
         COALESCE(CAST(p.capital_gain AS DOUBLE), m.capital_gain) AS capital_gain,
         COALESCE(CAST(p.capital_loss AS DOUBLE), m.capital_loss) AS capital_loss,
         COALESCE(CAST(p.hours_per_week AS DOUBLE), m.hours_per_week) AS hours_per_week
  FROM prepared p CROSS JOIN (
    SELECT avg(age) AS age, avg(capital_gain) AS capital_gain, avg(capital_loss) AS capital_loss,
           avg(hours_per_week) AS hours_per_week
    FROM prepared WHERE split = 'train') m
)
SELECT record_id, age, capital_gain, capital_loss, hours_per_week FROM imputed
