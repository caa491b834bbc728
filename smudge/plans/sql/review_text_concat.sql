-- Model text of every current review: title, headline and body, missing parts as ''.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM product_reviews
  ) WHERE rn = 1
)
SELECT l.review_id,
       COALESCE(p.product_title, '') || ' ' || COALESCE(l.review_headline, '') || ' ' || COALESCE(l.review_body, '') AS text
FROM latest l LEFT JOIN catalog_products p ON l.product_id = p.product_id
