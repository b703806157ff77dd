-- Dense features scaled by the train rows' mean and sample standard deviation.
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
),
m AS (
    SELECT c.row_id, c.user_id, c.merchant_id, c.label, c.origin,
           coalesce(u1, 0) AS u1, coalesce(u2, 0) AS u2, coalesce(u3, 0) AS u3, coalesce(u4, 0) AS u4,
           coalesce(u5, 0) AS u5, coalesce(u6, 0.0) AS u6, coalesce(u7, 0) AS u7, coalesce(u8, 0) AS u8,
           coalesce(u9, 0) AS u9, coalesce(u10, 0) AS u10,
           coalesce(m1, 0) AS m1, coalesce(m2, 0) AS m2, coalesce(m3, 0) AS m3, coalesce(m4, 0) AS m4,
           coalesce(m5, 0) AS m5, coalesce(m6, 0) AS m6, coalesce(m7, 0) AS m7, coalesce(m8, 0) AS m8,
           coalesce(m9, 0) AS m9, coalesce(m10, 0) AS m10,
           coalesce(um1, 0) AS um1, coalesce(um2, 0) AS um2, coalesce(um3, 0) AS um3, coalesce(um4, 0) AS um4,
           coalesce(um5, 0) AS um5, coalesce(um6, 0) AS um6, coalesce(um7, 0) AS um7, coalesce(um8, 0) AS um8,
           coalesce(um9, 0.0) AS um9,
           c.age_range, c.gender
    FROM cand c
    LEFT JOIN uf ON c.user_id = uf.user_id
    LEFT JOIN mf ON c.merchant_id = mf.merchant_id
    LEFT JOIN pf ON c.user_id = pf.user_id AND c.merchant_id = pf.merchant_id
),
fm AS (
SELECT row_id, user_id, merchant_id, label, origin,
       u1, u2, u3, u4, u5, u6, u7, u8, u9, u10,
       m1, m2, m3, m4, m5, m6, m7, m8, m9, m10,
       um1, um2, um3, um4, um5, um6, um7, um8, um9,
       CASE WHEN u7 = 0 THEN 0.0 ELSE u9 / u7 END AS r1,
       CASE WHEN m6 = 0 THEN 0.0 ELSE m8 / m6 END AS r2,
       CASE WHEN um5 = 0 THEN 0.0 ELSE um7 / um5 END AS r3,
       CAST(age_range = 0 AS INTEGER) AS age_0, CAST(age_range = 1 AS INTEGER) AS age_1,
       CAST(age_range = 2 AS INTEGER) AS age_2, CAST(age_range = 3 AS INTEGER) AS age_3,
       CAST(age_range = 4 AS INTEGER) AS age_4, CAST(age_range = 5 AS INTEGER) AS age_5,
       CAST(age_range = 6 AS INTEGER) AS age_6, CAST(age_range = 7 AS INTEGER) AS age_7,
       CAST(age_range = 8 AS INTEGER) AS age_8,
       CAST(gender = 0 AS INTEGER) AS g_0, CAST(gender = 1 AS INTEGER) AS g_1, CAST(gender = 2 AS INTEGER) AS g_2
FROM m
),
tr AS (SELECT * FROM fm WHERE origin = 'train')
SELECT row_id, origin,
       CASE WHEN (SELECT stddev_samp(u1) FROM tr) IS NULL OR (SELECT stddev_samp(u1) FROM tr) = 0 THEN 0.0 ELSE (u1 - (SELECT avg(u1) FROM tr)) / (SELECT stddev_samp(u1) FROM tr) END AS u1,
       CASE WHEN (SELECT stddev_samp(u2) FROM tr) IS NULL OR (SELECT stddev_samp(u2) FROM tr) = 0 THEN 0.0 ELSE (u2 - (SELECT avg(u2) FROM tr)) / (SELECT stddev_samp(u2) FROM tr) END AS u2,
       CASE WHEN (SELECT stddev_samp(u3) FROM tr) IS NULL OR (SELECT stddev_samp(u3) FROM tr) = 0 THEN 0.0 ELSE (u3 - (SELECT avg(u3) FROM tr)) / (SELECT stddev_samp(u3) FROM tr) END AS u3,
       CASE WHEN (SELECT stddev_samp(u4) FROM tr) IS NULL OR (SELECT stddev_samp(u4) FROM tr) = 0 THEN 0.0 ELSE (u4 - (SELECT avg(u4) FROM tr)) / (SELECT stddev_samp(u4) FROM tr) END AS u4,
       CASE WHEN (SELECT stddev_samp(u5) FROM tr) IS NULL OR (SELECT stddev_samp(u5) FROM tr) = 0 THEN 0.0 ELSE (u5 - (SELECT avg(u5) FROM tr)) / (SELECT stddev_samp(u5) FROM tr) END AS u5,
       CASE WHEN (SELECT stddev_samp(u6) FROM tr) IS NULL OR (SELECT stddev_samp(u6) FROM tr) = 0 THEN 0.0 ELSE (u6 - (SELECT avg(u6) FROM tr)) / (SELECT stddev_samp(u6) FROM tr) END AS u6,
       CASE WHEN (SELECT stddev_samp(u7) FROM tr) IS NULL OR (SELECT stddev_samp(u7) FROM tr) = 0 THEN 0.0 ELSE (u7 - (SELECT avg(u7) FROM tr)) / (SELECT stddev_samp(u7) FROM tr) END AS u7,
       CASE WHEN (SELECT stddev_samp(u8) FROM tr) IS NULL OR (SELECT stddev_samp(u8) FROM tr) = 0 THEN 0.0 ELSE (u8 - (SELECT avg(u8) FROM tr)) / (SELECT stddev_samp(u8) FROM tr) END AS u8,
       CASE WHEN (SELECT stddev_samp(u9) FROM tr) IS NULL OR (SELECT stddev_samp(u9) FROM tr) = 0 THEN 0.0 ELSE (u9 - (SELECT avg(u9) FROM tr)) / (SELECT stddev_samp(u9) FROM tr) END AS u9,
       CASE WHEN (SELECT stddev_samp(u10) FROM tr) IS NULL OR (SELECT stddev_samp(u10) FROM tr) = 0 THEN 0.0 ELSE (u10 - (SELECT avg(u10) FROM tr)) / (SELECT stddev_samp(u10) FROM tr) END AS u10,
       CASE WHEN (SELECT stddev_samp(m1) FROM tr) IS NULL OR (SELECT stddev_samp(m1) FROM tr) = 0 THEN 0.0 ELSE (m1 - (SELECT avg(m1) FROM tr)) / (SELECT stddev_samp(m1) FROM tr) END AS m1,
       CASE WHEN (SELECT stddev_samp(m2) FROM tr) IS NULL OR (SELECT stddev_samp(m2) FROM tr) = 0 THEN 0.0 ELSE (m2 - (SELECT avg(m2) FROM tr)) / (SELECT stddev_samp(m2) FROM tr) END AS m2,
       CASE WHEN (SELECT stddev_samp(m3) FROM tr) IS NULL OR (SELECT stddev_samp(m3) FROM tr) = 0 THEN 0.0 ELSE (m3 - (SELECT avg(m3) FROM tr)) / (SELECT stddev_samp(m3) FROM tr) END AS m3,
       CASE WHEN (SELECT stddev_samp(m4) FROM tr) IS NULL OR (SELECT stddev_samp(m4) FROM tr) = 0 THEN 0.0 ELSE (m4 - (SELECT avg(m4) FROM tr)) / (SELECT stddev_samp(m4) FROM tr) END AS m4,
       CASE WHEN (SELECT stddev_samp(m5) FROM tr) IS NULL OR (SELECT stddev_samp(m5) FROM tr) = 0 THEN 0.0 ELSE (m5 - (SELECT avg(m5) FROM tr)) / (SELECT stddev_samp(m5) FROM tr) END AS m5,
       CASE WHEN (SELECT stddev_samp(m6) FROM tr) IS NULL OR (SELECT stddev_samp(m6) FROM tr) = 0 THEN 0.0 ELSE (m6 - (SELECT avg(m6) FROM tr)) / (SELECT stddev_samp(m6) FROM tr) END AS m6,
       CASE WHEN (SELECT stddev_samp(m7) FROM tr) IS NULL OR (SELECT stddev_samp(m7) FROM tr) = 0 THEN 0.0 ELSE (m7 - (SELECT avg(m7) FROM tr)) / (SELECT stddev_samp(m7) FROM tr) END AS m7,
       CASE WHEN (SELECT stddev_samp(m8) FROM tr) IS NULL OR (SELECT stddev_samp(m8) FROM tr) = 0 THEN 0.0 ELSE (m8 - (SELECT avg(m8) FROM tr)) / (SELECT stddev_samp(m8) FROM tr) END AS m8,
       CASE WHEN (SELECT stddev_samp(m9) FROM tr) IS NULL OR (SELECT stddev_samp(m9) FROM tr) = 0 THEN 0.0 ELSE (m9 - (SELECT avg(m9) FROM tr)) / (SELECT stddev_samp(m9) FROM tr) END AS m9,
       CASE WHEN (SELECT stddev_samp(m10) FROM tr) IS NULL OR (SELECT stddev_samp(m10) FROM tr) = 0 THEN 0.0 ELSE (m10 - (SELECT avg(m10) FROM tr)) / (SELECT stddev_samp(m10) FROM tr) END AS m10,
       CASE WHEN (SELECT stddev_samp(um1) FROM tr) IS NULL OR (SELECT stddev_samp(um1) FROM tr) = 0 THEN 0.0 ELSE (um1 - (SELECT avg(um1) FROM tr)) / (SELECT stddev_samp(um1) FROM tr) END AS um1,
       CASE WHEN (SELECT stddev_samp(um2) FROM tr) IS NULL OR (SELECT stddev_samp(um2) FROM tr) = 0 THEN 0.0 ELSE (um2 - (SELECT avg(um2) FROM tr)) / (SELECT stddev_samp(um2) FROM tr) END AS um2,
       CASE WHEN (SELECT stddev_samp(um3) FROM tr) IS NULL OR (SELECT stddev_samp(um3) FROM tr) = 0 THEN 0.0 ELSE (um3 - (SELECT avg(um3) FROM tr)) / (SELECT stddev_samp(um3) FROM tr) END AS um3,
       CASE WHEN (SELECT stddev_samp(um4) FROM tr) IS NULL OR (SELECT stddev_samp(um4) FROM tr) = 0 THEN 0.0 ELSE (um4 - (SELECT avg(um4) FROM tr)) / (SELECT stddev_samp(um4) FROM tr) END AS um4,
       CASE WHEN (SELECT stddev_samp(um5) FROM tr) IS NULL OR (SELECT stddev_samp(um5) FROM tr) = 0 THEN 0.0 ELSE (um5 - (SELECT avg(um5) FROM tr)) / (SELECT stddev_samp(um5) FROM tr) END AS um5,
       CASE WHEN (SELECT stddev_samp(um6) FROM tr) IS NULL OR (SELECT stddev_samp(um6) FROM tr) = 0 THEN 0.0 ELSE (um6 - (SELECT avg(um6) FROM tr)) / (SELECT stddev_samp(um6) FROM tr) END AS um6,
       CASE WHEN (SELECT stddev_samp(um7) FROM tr) IS NULL OR (SELECT stddev_samp(um7) FROM tr) = 0 THEN 0.0 ELSE (um7 - (SELECT avg(um7) FROM tr)) / (SELECT stddev_samp(um7) FROM tr) END AS um7,
       CASE WHEN (SELECT stddev_samp(um8) FROM tr) IS NULL OR (SELECT stddev_samp(um8) FROM tr) = 0 THEN 0.0 ELSE (um8 - (SELECT avg(um8) FROM tr)) / (SELECT stddev_samp(um8) FROM tr) END AS um8,
       CASE WHEN (SELECT stddev_samp(um9) FROM tr) IS NULL OR (SELECT stddev_samp(um9) FROM tr) = 0 THEN 0.0 ELSE (um9 - (SELECT avg(um9) FROM tr)) / (SELECT stddev_samp(um9) FROM tr) END AS um9,
       CASE WHEN (SELECT stddev_samp(r1) FROM tr) IS NULL OR (SELECT stddev_samp(r1) FROM tr) = 0 THEN 0.0 ELSE (r1 - (SELECT avg(r1) FROM tr)) / (SELECT stddev_samp(r1) FROM tr) END AS r1,
       CASE WHEN (SELECT stddev_samp(r2) FROM tr) IS NULL OR (SELECT stddev_samp(r2) FROM tr) = 0 THEN 0.0 ELSE (r2 - (SELECT avg(r2) FROM tr)) / (SELECT stddev_samp(r2) FROM tr) END AS r2,
       CASE WHEN (SELECT stddev_samp(r3) FROM tr) IS NULL OR (SELECT stddev_samp(r3) FROM tr) = 0 THEN 0.0 ELSE (r3 - (SELECT avg(r3) FROM tr)) / (SELECT stddev_samp(r3) FROM tr) END AS r3,
       CASE WHEN (SELECT stddev_samp(age_0) FROM tr) IS NULL OR (SELECT stddev_samp(age_0) FROM tr) = 0 THEN 0.0 ELSE (age_0 - (SELECT avg(age_0) FROM tr)) / (SELECT stddev_samp(age_0) FROM tr) END AS age_0,
       CASE WHEN (SELECT stddev_samp(age_1) FROM tr) IS NULL OR (SELECT stddev_samp(age_1) FROM tr) = 0 THEN 0.0 ELSE (age_1 - (SELECT avg(age_1) FROM tr)) / (SELECT stddev_samp(age_1) FROM tr) END AS age_1,
       CASE WHEN (SELECT stddev_samp(age_2) FROM tr) IS NULL OR (SELECT stddev_samp(age_2) FROM tr) = 0 THEN 0.0 ELSE (age_2 - (SELECT avg(age_2) FROM tr)) / (SELECT stddev_samp(age_2) FROM tr) END AS age_2,
       CASE WHEN (SELECT stddev_samp(age_3) FROM tr) IS NULL OR (SELECT stddev_samp(age_3) FROM tr) = 0 THEN 0.0 ELSE (age_3 - (SELECT avg(age_3) FROM tr)) / (SELECT stddev_samp(age_3) FROM tr) END AS age_3,
       CASE WHEN (SELECT stddev_samp(age_4) FROM tr) IS NULL OR (SELECT stddev_samp(age_4) FROM tr) = 0 THEN 0.0 ELSE (age_4 - (SELECT avg(age_4) FROM tr)) / (SELECT stddev_samp(age_4) FROM tr) END AS age_4,
       CASE WHEN (SELECT stddev_samp(age_5) FROM tr) IS NULL OR (SELECT stddev_samp(age_5) FROM tr) = 0 THEN 0.0 ELSE (age_5 - (SELECT avg(age_5) FROM tr)) / (SELECT stddev_samp(age_5) FROM tr) END AS age_5,
       CASE WHEN (SELECT stddev_samp(age_6) FROM tr) IS NULL OR (SELECT stddev_samp(age_6) FROM tr) = 0 THEN 0.0 ELSE (age_6 - (SELECT avg(age_6) FROM tr)) / (SELECT stddev_samp(age_6) FROM tr) END AS age_6,
       CASE WHEN (SELECT stddev_samp(age_7) FROM tr) IS NULL OR (SELECT stddev_samp(age_7) FROM tr) = 0 THEN 0.0 ELSE (age_7 - (SELECT avg(age_7) FROM tr)) / (SELECT stddev_samp(age_7) FROM tr) END AS age_7,
       CASE WHEN (SELECT stddev_samp(age_8) FROM tr) IS NULL OR (SELECT stddev_samp(age_8) FROM tr) = 0 THEN 0.0 ELSE (age_8 - (SELECT avg(age_8) FROM tr)) / (SELECT stddev_samp(age_8) FROM tr) END AS age_8,
       CASE WHEN (SELECT stddev_samp(g_0) FROM tr) IS NULL OR (SELECT stddev_samp(g_0) FROM tr) = 0 THEN 0.0 ELSE (g_0 - (SELECT avg(g_0) FROM tr)) / (SELECT stddev_samp(g_0) FROM tr) END AS g_0,
       CASE WHEN (SELECT stddev_samp(g_1) FROM tr) IS NULL OR (SELECT stddev_samp(g_1) FROM tr) = 0 THEN 0.0 ELSE (g_1 - (SELECT avg(g_1) FROM tr)) / (SELECT stddev_samp(g_1) FROM tr) END AS g_1,
       CASE WHEN (SELECT stddev_samp(g_2) FROM tr) IS NULL OR (SELECT stddev_samp(g_2) FROM tr) = 0 THEN 0.0 ELSE (g_2 - (SELECT avg(g_2) FROM tr)) / (SELECT stddev_samp(g_2) FROM tr) END AS g_2
FROM fm
