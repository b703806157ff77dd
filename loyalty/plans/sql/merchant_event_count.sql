-- merchant event count
SELECT seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS m1 FROM user_log GROUP BY seller_id
