-- Behaviour profile of each merchant, with its negative-sample count.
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
)
SELECT merchant_id, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10,
       CASE WHEN m6 = 0 THEN 0.0 ELSE m8 / m6 END AS r2
FROM mf
