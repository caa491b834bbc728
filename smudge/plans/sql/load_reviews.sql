-- The current review table: the most recent load of every review, and how many loads were seen.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM product_reviews
  ) WHERE rn = 1
),
versions AS (SELECT review_id, count(DISTINCT loaded_at) AS versions FROM product_reviews GROUP BY review_id)
SELECT l.review_id, marketplace, customer_id, product_id, vine, verified_purchase, review_headline, review_body,
       review_date, loaded_at, v.versions
FROM latest l JOIN versions v USING (review_id)
