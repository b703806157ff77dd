-- Stand-in vector of every non-padding merchant-history entry.
WITH dict AS (
    SELECT column_name, value,
           CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
    FROM (
        SELECT 'user_id' AS column_name, CAST(user_id AS BIGINT) AS value FROM user_log
        UNION SELECT 'item_id', item_id FROM user_log
        UNION SELECT 'cat_id', cat_id FROM user_log
        UNION SELECT 'brand_id', coalesce(brand_id, 0) FROM user_log
        UNION SELECT 'merchant_id', CASE WHEN seller_id > 0 THEN seller_id ELSE error('seller_id must be positive') END FROM user_log
        UNION SELECT 'merchant_id', 0
    )
),
numbered AS (
    SELECT row_number() OVER () - 1 AS log_seq, * FROM user_log
),
firsts AS (
    SELECT user_id, log_seq, seller_id, action_type,
           row_number() OVER (PARTITION BY user_id ORDER BY log_seq) AS rn
    FROM numbered
),
hist AS (
    SELECT f.user_id,
           list_resize(list(d.code ORDER BY f.log_seq), 500, 0) AS hist_merchant_id,
           list_resize(list(CASE WHEN f.action_type BETWEEN 0 AND 3 THEN f.action_type + 1 END ORDER BY f.log_seq), 500, 0) AS hist_action_type
    FROM firsts f JOIN dict d ON d.column_name = 'merchant_id' AND d.value = f.seller_id
    WHERE f.rn <= 500
    GROUP BY f.user_id
),
e AS (
    SELECT user_id, CAST(generate_subscripts(hist_merchant_id, 1) AS INTEGER) AS position,
           unnest(hist_merchant_id) AS code
    FROM hist
)
SELECT user_id, position, code, list_transform(range(8), lambda d: ((7 * code + 3 * d) % 11 - 5) / 10.0) AS vector
FROM e WHERE code <> 0
