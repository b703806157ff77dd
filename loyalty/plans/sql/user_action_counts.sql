-- Clicks, add-to-carts, purchases and favourites per shopper.
SELECT user_id,
       CAST(count_if(action_type = 0) AS BIGINT) AS u7,
       CAST(count_if(action_type = 1) AS BIGINT) AS u8,
       CAST(count_if(action_type = 2) AS BIGINT) AS u9,
       CAST(count_if(action_type = 3) AS BIGINT) AS u10
FROM user_log GROUP BY user_id
