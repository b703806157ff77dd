-- Exact ROC AUC of stand-in scores on train rows, ties counting one half.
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
tr AS (SELECT * FROM fm WHERE origin = 'train'),
long AS (
    SELECT 'um1' AS score, CAST(um1 AS DOUBLE) AS s, label FROM tr
    UNION ALL SELECT 'u1', CAST(u1 AS DOUBLE), label FROM tr
    UNION ALL SELECT 'm1', CAST(m1 AS DOUBLE), label FROM tr
    UNION ALL SELECT 'r3', r3, label FROM tr
),
pos AS (SELECT score, s FROM long WHERE label = 1),
neg AS (SELECT score, s FROM long WHERE label = 0),
pairs AS (
    SELECT p.score, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins
    FROM pos p JOIN neg n ON p.score = n.score GROUP BY p.score
),
counts AS (
    SELECT score, CAST(count_if(label = 1) AS BIGINT) AS n_pos, CAST(count_if(label = 0) AS BIGINT) AS n_neg
    FROM long GROUP BY score
)
SELECT c.score, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN coalesce(p.wins, 0) / (c.n_pos * c.n_neg) END AS auc
FROM counts c LEFT JOIN pairs p USING (score)
