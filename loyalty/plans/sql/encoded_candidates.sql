-- Candidates with user and merchant codes (an uncoded id fails).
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
cands AS (
    SELECT row_number() OVER (ORDER BY part, pos) - 1 AS row_id, user_id, merchant_id, label, origin
    FROM (
        SELECT 0 AS part, row_number() OVER () AS pos, user_id, merchant_id, label, 'train' AS origin FROM train_pairs
        UNION ALL
        SELECT 1 AS part, row_number() OVER () AS pos, user_id, merchant_id, CAST(NULL AS INTEGER) AS label, 'test' AS origin FROM test_pairs
    )
),
prof AS (
    SELECT user_id,
           CASE WHEN count(*) > 1 THEN error('user_id occurs twice in user_info') ELSE max(age_range) END AS age_range,
           CASE WHEN count(*) > 1 THEN error('user_id occurs twice in user_info') ELSE max(gender) END AS gender
    FROM user_info GROUP BY user_id
),
cand AS (
    SELECT c.row_id, c.user_id, c.merchant_id, c.label, c.origin,
           CAST(coalesce(p.age_range, 0) AS TINYINT) AS age_range,
           CAST(coalesce(p.gender, 2) AS TINYINT) AS gender
    FROM cands c LEFT JOIN prof p ON c.user_id = p.user_id
)
SELECT c.row_id, c.origin, c.label,
       coalesce(u.code, error('candidate user has no code')) AS user_id,
       coalesce(m.code, error('candidate merchant has no code')) AS merchant_id,
       c.age_range, c.gender
FROM cand c
LEFT JOIN dict u ON u.column_name = 'user_id' AND u.value = c.user_id
LEFT JOIN dict m ON m.column_name = 'merchant_id' AND m.value = c.merchant_id
