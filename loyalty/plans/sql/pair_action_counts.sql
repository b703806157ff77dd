-- Clicks, add-to-carts, purchases and favourites per (user, merchant) pair.
SELECT user_id, seller_id AS merchant_id,
       CAST(count_if(action_type = 0) AS BIGINT) AS um5,
       CAST(count_if(action_type = 1) AS BIGINT) AS um6,
       CAST(count_if(action_type = 2) AS BIGINT) AS um7,
       CAST(count_if(action_type = 3) AS BIGINT) AS um8
FROM user_log GROUP BY user_id, seller_id
