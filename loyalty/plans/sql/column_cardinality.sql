-- Distinct values of every non-sequence model input over train rows.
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
dict AS (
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
mi AS (
SELECT fm.row_id, fm.origin, fm.label,
       coalesce(u.code, error('candidate user has no code')) AS user_id,
       coalesce(mc.code, error('candidate merchant has no code')) AS merchant_id,
       3 AS action_type,
       fm.* EXCLUDE (row_id, origin, label, user_id, merchant_id),
       coalesce(h.hist_merchant_id, error('candidate user has no log rows')) AS hist_merchant_id,
       h.hist_action_type
FROM fm
LEFT JOIN dict u ON u.column_name = 'user_id' AND u.value = fm.user_id
LEFT JOIN dict mc ON mc.column_name = 'merchant_id' AND mc.value = fm.merchant_id
LEFT JOIN hist h ON h.user_id = fm.user_id
),
tmi AS (SELECT * FROM mi WHERE origin = 'train')
SELECT 'user_id' AS column_name, CAST(count(DISTINCT user_id) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'merchant_id' AS column_name, CAST(count(DISTINCT merchant_id) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'action_type' AS column_name, CAST(count(DISTINCT action_type) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u1' AS column_name, CAST(count(DISTINCT u1) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u2' AS column_name, CAST(count(DISTINCT u2) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u3' AS column_name, CAST(count(DISTINCT u3) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u4' AS column_name, CAST(count(DISTINCT u4) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u5' AS column_name, CAST(count(DISTINCT u5) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u6' AS column_name, CAST(count(DISTINCT u6) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u7' AS column_name, CAST(count(DISTINCT u7) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u8' AS column_name, CAST(count(DISTINCT u8) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u9' AS column_name, CAST(count(DISTINCT u9) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'u10' AS column_name, CAST(count(DISTINCT u10) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm1' AS column_name, CAST(count(DISTINCT m1) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm2' AS column_name, CAST(count(DISTINCT m2) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm3' AS column_name, CAST(count(DISTINCT m3) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm4' AS column_name, CAST(count(DISTINCT m4) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm5' AS column_name, CAST(count(DISTINCT m5) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm6' AS column_name, CAST(count(DISTINCT m6) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm7' AS column_name, CAST(count(DISTINCT m7) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm8' AS column_name, CAST(count(DISTINCT m8) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm9' AS column_name, CAST(count(DISTINCT m9) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'm10' AS column_name, CAST(count(DISTINCT m10) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um1' AS column_name, CAST(count(DISTINCT um1) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um2' AS column_name, CAST(count(DISTINCT um2) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um3' AS column_name, CAST(count(DISTINCT um3) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um4' AS column_name, CAST(count(DISTINCT um4) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um5' AS column_name, CAST(count(DISTINCT um5) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um6' AS column_name, CAST(count(DISTINCT um6) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um7' AS column_name, CAST(count(DISTINCT um7) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um8' AS column_name, CAST(count(DISTINCT um8) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'um9' AS column_name, CAST(count(DISTINCT um9) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'r1' AS column_name, CAST(count(DISTINCT r1) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'r2' AS column_name, CAST(count(DISTINCT r2) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'r3' AS column_name, CAST(count(DISTINCT r3) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_0' AS column_name, CAST(count(DISTINCT age_0) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_1' AS column_name, CAST(count(DISTINCT age_1) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_2' AS column_name, CAST(count(DISTINCT age_2) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_3' AS column_name, CAST(count(DISTINCT age_3) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_4' AS column_name, CAST(count(DISTINCT age_4) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_5' AS column_name, CAST(count(DISTINCT age_5) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_6' AS column_name, CAST(count(DISTINCT age_6) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_7' AS column_name, CAST(count(DISTINCT age_7) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'age_8' AS column_name, CAST(count(DISTINCT age_8) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'g_0' AS column_name, CAST(count(DISTINCT g_0) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'g_1' AS column_name, CAST(count(DISTINCT g_1) AS BIGINT) AS n_distinct FROM tmi
    UNION ALL SELECT 'g_2' AS column_name, CAST(count(DISTINCT g_2) AS BIGINT) AS n_distinct FROM tmi
