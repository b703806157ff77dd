-- Each candidate's merchant history pooled against its merchant with stand-in vectors.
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
),
ch AS (
SELECT c.row_id, c.user_id, c.merchant_id, c.origin, c.label,
       coalesce(m.code, error('candidate merchant has no code')) AS merchant_code,
       3 AS action_type,
       coalesce(h.hist_merchant_id, error('candidate user has no log rows')) AS hist_merchant_id,
       h.hist_action_type
FROM cands c
LEFT JOIN dict m ON m.column_name = 'merchant_id' AND m.value = c.merchant_id
LEFT JOIN hist h ON h.user_id = c.user_id
),
e AS (
    SELECT row_id, merchant_code, unnest(hist_merchant_id) AS code FROM ch
),
v AS (
    SELECT row_id, list_transform(range(8), lambda d: ((7 * code + 3 * d) % 11 - 5) / 10.0) AS ev, list_transform(range(8), lambda d: ((7 * merchant_code + 3 * d) % 11 - 5) / 10.0) AS qv
    FROM e WHERE code <> 0
),
wv AS (
    SELECT row_id, ev, list_sum(list_transform(range(8), lambda d: ev[d + 1] * qv[d + 1])) AS w FROM v
),
dims AS (
    SELECT row_id, d, sum(w * ev[d + 1]) AS x FROM wv, range(8) t(d) GROUP BY row_id, d
),
pooled AS (SELECT row_id, list(x ORDER BY d) AS pooled FROM dims GROUP BY row_id)
SELECT ch.row_id, coalesce(p.pooled, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS pooled
FROM ch LEFT JOIN pooled p USING (row_id)
