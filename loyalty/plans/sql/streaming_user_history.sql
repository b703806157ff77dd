-- Each user's first 500 actions in log order as raw seller ids and actions + 1.
WITH numbered AS (
    SELECT row_number() OVER () - 1 AS log_seq, * FROM user_log
),
firsts AS (
    SELECT user_id, log_seq, seller_id, action_type,
           row_number() OVER (PARTITION BY user_id ORDER BY log_seq) AS rn
    FROM numbered
)
SELECT user_id,
       list_resize(list(seller_id ORDER BY log_seq), 500, 0) AS hist_seller_id,
       list_resize(list(CASE WHEN action_type BETWEEN 0 AND 3 THEN action_type + 1 END ORDER BY log_seq), 500, 0) AS hist_action_type
FROM firsts WHERE rn <= 500
GROUP BY user_id
