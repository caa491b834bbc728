-- The review label: 1 when the review got no helpful vote.
SELECT review_id, COALESCE(helpful_votes > 0, false) AS helpful,
       CASE WHEN COALESCE(helpful_votes > 0, false) THEN 0 ELSE 1 END AS label
FROM (SELECT DISTINCT * FROM review_ratings)
