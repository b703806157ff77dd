-- Log rows per shopper.
SELECT user_id, CAST(count(*) AS BIGINT) AS u1 FROM user_log GROUP BY user_id
