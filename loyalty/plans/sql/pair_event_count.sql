-- pair event count
SELECT user_id, seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS um1 FROM user_log GROUP BY user_id, seller_id
