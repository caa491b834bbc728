-- Dense ids 0..n-1 over valid distinct images in image_id order.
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
)
SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS row_id FROM checked WHERE reason IS NULL
