-- Distinct items, categories, merchants and brands per shopper.
SELECT user_id,
       CAST(count(DISTINCT item_id) AS BIGINT) AS u2,
       CAST(count(DISTINCT cat_id) AS BIGINT) AS u3,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS u4,
       CAST(count(DISTINCT coalesce(brand_id, 0)) AS BIGINT) AS u5
FROM user_log GROUP BY user_id
