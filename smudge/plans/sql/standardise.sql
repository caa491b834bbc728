-- Logged numeric answers standardised with training mean and population sd (a zero sd counts as 1).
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
),
logged AS (
  SELECT record_id, split,
         CASE WHEN age > 0 THEN ln(age) WHEN age = 0 THEN 0.0 END AS age,
         CASE WHEN capital_gain > 0 THEN ln(capital_gain) WHEN capital_gain = 0 THEN 0.0 END AS capital_gain,
         CASE WHEN capital_loss > 0 THEN ln(capital_loss) WHEN capital_loss = 0 THEN 0.0 END AS capital_loss,
         CASE WHEN hours_per_week > 0 THEN ln(hours_per_week) WHEN hours_per_week = 0 THEN 0.0 END AS hours_per_week
  FROM imputed
),
s AS (
  SELECT avg(age) AS m1, stddev_pop(age) AS s1, avg(capital_gain) AS m2, stddev_pop(capital_gain) AS s2,
         avg(capital_loss) AS m3, stddev_pop(capital_loss) AS s3, avg(hours_per_week) AS m4,
         stddev_pop(hours_per_week) AS s4
  FROM logged WHERE split = 'train'
)
SELECT record_id,
       (age - m1) / CASE WHEN s1 IS NULL OR s1 = 0 THEN 1 ELSE s1 END AS age,
       (capital_gain - m2) / CASE WHEN s2 IS NULL OR s2 = 0 THEN 1 ELSE s2 END AS capital_gain,
       (capital_loss - m3) / CASE WHEN s3 IS NULL OR s3 = 0 THEN 1 ELSE s3 END AS capital_loss,
       (hours_per_week - m4) / CASE WHEN s4 IS NULL OR s4 = 0 THEN 1 ELSE s4 END AS hours_per_week
FROM logged CROSS JOIN s
