-- Distinct users, items, categories and brands per merchant.
SELECT seller_id AS merchant_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS m2,
       CAST(count(DISTINCT item_id) AS BIGINT) AS m3,
       CAST(count(DISTINCT cat_id) AS BIGINT) AS m4,
       CAST(count(DISTINCT coalesce(brand_id, 0)) AS BIGINT) AS m5
FROM user_log GROUP BY seller_id
