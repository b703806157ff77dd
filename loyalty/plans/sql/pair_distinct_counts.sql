-- Distinct items, categories and brands per (user, merchant) pair.
SELECT user_id, seller_id AS merchant_id,
       CAST(count(DISTINCT item_id) AS BIGINT) AS um2,
       CAST(count(DISTINCT cat_id) AS BIGINT) AS um3,
       CAST(count(DISTINCT coalesce(brand_id, 0)) AS BIGINT) AS um4
FROM user_log GROUP BY user_id, seller_id
