-- The current review table a stream must converge to: the most recent load of every review.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM product_reviews
  ) WHERE rn = 1
)
SELECT review_id, marketplace, customer_id, product_id, vine, verified_purchase, review_headline, review_body,
       review_date, loaded_at
FROM latest
