-- Clicks, add-to-carts, purchases and favourites per merchant.
SELECT seller_id AS merchant_id,
       CAST(count_if(action_type = 0) AS BIGINT) AS m6,
       CAST(count_if(action_type = 1) AS BIGINT) AS m7,
       CAST(count_if(action_type = 2) AS BIGINT) AS m8,
       CAST(count_if(action_type = 3) AS BIGINT) AS m9
FROM user_log GROUP BY seller_id
