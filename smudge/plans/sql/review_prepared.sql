-- Prepared reviews: current verified US game reviews since the start date with ratings, product and category.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM product_reviews
  ) WHERE rn = 1
),
ratings AS (SELECT DISTINCT * FROM review_ratings)
SELECT l.review_id,
       CASE WHEN l.review_date <= DATE '2015-07-31' THEN 'train' ELSE 'test' END AS split,
       CASE WHEN COALESCE(r.helpful_votes > 0, false) THEN 0 ELSE 1 END AS label,
       r.star_rating, l.vine, l.verified_purchase, p.category_id,
       COALESCE(p.product_title, '') || ' ' || COALESCE(l.review_headline, '') || ' ' || COALESCE(l.review_body, '') AS text
FROM latest l
JOIN ratings r ON r.review_id = l.review_id
JOIN catalog_products p ON p.product_id = l.product_id
JOIN review_categories c ON c.id = p.category_id AND c.category = 'Digital_Video_Games'
WHERE l.marketplace = 'US' AND l.verified_purchase = 'Y' AND l.review_date >= DATE '2015-01-01'
