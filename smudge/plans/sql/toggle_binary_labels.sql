-- The 0/1 Ankle boot label flipped for every reported image.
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
images AS (
  SELECT c.image_id, CASE WHEN k.category_name = 'Ankle boot' THEN 1 ELSE 0 END AS label
  FROM checked c JOIN image_categories k ON c.category_id = k.category_id
  WHERE c.reason IS NULL AND k.category_name IN ('Sneaker', 'Ankle boot')
),
reported AS (SELECT DISTINCT image_id FROM mislabel_reports)
SELECT i.image_id, CASE WHEN r.image_id IS NOT NULL THEN 1 - i.label ELSE i.label END AS label
FROM images i LEFT JOIN reported r ON i.image_id = r.image_id
