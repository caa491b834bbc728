-- Missing categorical answers filled with the commonest training value (smallest value on ties).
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
fill AS (
  SELECT
    (SELECT workclass FROM prepared WHERE split = 'train' AND workclass IS NOT NULL
     GROUP BY workclass ORDER BY count(*) DESC, workclass LIMIT 1) AS workclass,
    (SELECT education FROM prepared WHERE split = 'train' AND education IS NOT NULL
     GROUP BY education ORDER BY count(*) DESC, education LIMIT 1) AS education,
    (SELECT occupation FROM prepared WHERE split = 'train' AND occupation IS NOT NULL
     GROUP BY occupation ORDER BY count(*) DESC, occupation LIMIT 1) AS occupation
)
SELECT p.record_id, COALESCE(p.workclass, f.workclass) AS workclass, COALESCE(p.education, f.education) AS education,
       COALESCE(p.occupation, f.occupation) AS occupation
FROM prepared p CROSS JOIN fill f
