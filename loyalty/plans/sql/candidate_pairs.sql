-- Train rows then test rows, numbered from 0, with profile codes filled.
WITH cands AS (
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
SELECT * FROM cand
