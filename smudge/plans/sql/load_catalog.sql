-- Catalog products with their category name, missing or unknown categories kept.
SELECT p.product_id, p.product_title, p.category_id, c.category, c.category IS NOT NULL AS known_category
FROM catalog_products p LEFT JOIN review_categories c ON p.category_id = c.id
