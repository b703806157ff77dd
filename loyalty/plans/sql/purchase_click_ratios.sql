-- Purchases per click of each candidate's user, merchant and pair.
WITH log AS (
    SELECT user_id, item_id, cat_id, seller_id AS merchant_id,
           coalesce(brand_id, 0) AS brand_id, time_stamp, action_type,
           CASE
               WHEN time_stamp IS NULL THEN NULL
               WHEN regexp_matches(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$')
               THEN CAST(regexp_extract(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', 1) AS INTEGER) * 60
                    + CAST(regexp_extract(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', 2) AS INTEGER)
               ELSE error('unreadable time_stamp')
           END AS minute_of_day
    FROM user_log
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
uf AS (
    SELECT user_id,
           CAST(count(*) AS BIGINT) AS u1,
           CAST(count(DISTINCT item_id) AS BIGINT) AS u2,
           CAST(count(DISTINCT cat_id) AS BIGINT) AS u3,
           CAST(count(DISTINCT merchant_id) AS BIGINT) AS u4,
           CAST(count(DISTINCT brand_id) AS BIGINT) AS u5,
           (max(minute_of_day) - min(minute_of_day)) / 60.0 AS u6,
           CAST(count_if(action_type = 0) AS BIGINT) AS u7,
           CAST(count_if(action_type = 1) AS BIGINT) AS u8,
           CAST(count_if(action_type = 2) AS BIGINT) AS u9,
           CAST(count_if(action_type = 3) AS BIGINT) AS u10
    FROM log GROUP BY user_id
),
mneg AS (
    SELECT merchant_id, CAST(count(*) AS BIGINT) AS m10 FROM pair_samples WHERE label = -1 GROUP BY merchant_id
),
mlog AS (
    SELECT merchant_id,
           CAST(count(*) AS BIGINT) AS m1,
           CAST(count(DISTINCT user_id) AS BIGINT) AS m2,
           CAST(count(DISTINCT item_id) AS BIGINT) AS m3,
           CAST(count(DISTINCT cat_id) AS BIGINT) AS m4,
           CAST(count(DISTINCT brand_id) AS BIGINT) AS m5,
           CAST(count_if(action_type = 0) AS BIGINT) AS m6,
           CAST(count_if(action_type = 1) AS BIGINT) AS m7,
           CAST(count_if(action_type = 2) AS BIGINT) AS m8,
           CAST(count_if(action_type = 3) AS BIGINT) AS m9
    FROM log GROUP BY merchant_id
),
mf AS (
    SELECT mlog.*, coalesce(mneg.m10, 0) AS m10 FROM mlog LEFT JOIN mneg USING (merchant_id)
),
pf AS (
    SELECT user_id, merchant_id,
           CAST(count(*) AS BIGINT) AS um1,
           CAST(count(DISTINCT item_id) AS BIGINT) AS um2,
           CAST(count(DISTINCT cat_id) AS BIGINT) AS um3,
           CAST(count(DISTINCT brand_id) AS BIGINT) AS um4,
           CAST(count_if(action_type = 0) AS BIGINT) AS um5,
           CAST(count_if(action_type = 1) AS BIGINT) AS um6,
           CAST(count_if(action_type = 2) AS BIGINT) AS um7,
           CAST(count_if(action_type = 3) AS BIGINT) AS um8,
           (max(minute_of_day) - min(minute_of_day)) / 60.0 AS um9
    FROM log GROUP BY user_id, merchant_id
)
SELECT c.row_id, c.user_id, c.merchant_id,
       CASE WHEN coalesce(u7, 0) = 0 THEN 0.0 ELSE u9 / u7 END AS r1,
       CASE WHEN coalesce(m6, 0) = 0 THEN 0.0 ELSE m8 / m6 END AS r2,
       CASE WHEN coalesce(um5, 0) = 0 THEN 0.0 ELSE um7 / um5 END AS r3
FROM cand c
LEFT JOIN uf ON c.user_id = uf.user_id
LEFT JOIN mf ON c.merchant_id = mf.merchant_id
LEFT JOIN pf ON c.user_id = pf.user_id AND c.merchant_id = pf.merchant_id
