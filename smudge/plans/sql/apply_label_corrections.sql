-- Sneaker and Ankle boot images with reported labels swapped.
WITH rows AS (SELECT DISTINCT image_id, image, category_id FROM product_images),
checked AS (
  SELECT image_id, image, category_id,
         CASE WHEN image IS NULL THEN NULL ELSE len(string_split(image, ':')) END AS n_tokens,
         CASE WHEN image IS NULL THEN 'null'
              WHEN len(string_split(image, ':')) <> 784 THEN 'count'
              WHEN NOT list_bool_and(list_transform(string_split(image, ':'),
                       lambda t: regexp_full_match(t, '[0-9]{1,3}') AND TRY_CAST(t AS INTEGER) <= 255)) THEN 'token'
         END AS reason
  FROM rows
),
images AS (SELECT image_id, category_id FROM checked WHERE reason IS NULL AND category_id IN (7, 9)),
reported AS (SELECT DISTINCT image_id FROM mislabel_reports)
SELECT i.image_id,
       CASE WHEN r.image_id IS NOT NULL THEN 16 - i.category_id ELSE i.category_id END AS category_id,
       r.image_id IS NOT NULL AS corrected
FROM images i LEFT JOIN reported r ON i.image_id = r.image_id
