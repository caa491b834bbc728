-- Ratings of existing reviews, repeats collapsed.
SELECT DISTINCT review_id, star_rating, helpful_votes, total_votes
FROM review_ratings
WHERE review_id IN (SELECT review_id FROM product_reviews)
