-- Exact repeats, re-crawls, edited bodies and changed flags in the raw review crawl, by UTC day.
WITH versions AS (
  SELECT review_id, loaded_at, count(*) AS n, any_value(struct_pack(body := review_body, flag := verified_purchase)) AS v
  FROM product_reviews GROUP BY review_id, loaded_at
),
compared AS (
  SELECT *, lag(v) OVER (PARTITION BY review_id ORDER BY loaded_at) AS old,
         row_number() OVER (PARTITION BY review_id ORDER BY loaded_at) > 1 AS again
  FROM versions
)
SELECT CAST(timezone('UTC', CAST(loaded_at AS TIMESTAMPTZ)) AS DATE) AS crawl_day, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n - 1) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE again) AS recrawls,
       count(*) FILTER (WHERE again AND v.body IS DISTINCT FROM old.body) AS edited_bodies,
       count(*) FILTER (WHERE again AND v.flag IS DISTINCT FROM old.flag) AS changed_flags
FROM compared GROUP BY crawl_day
