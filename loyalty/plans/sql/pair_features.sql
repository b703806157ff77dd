-- Behaviour profile of each logged (user, merchant) pair.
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
SELECT *, CASE WHEN um5 = 0 THEN 0.0 ELSE um7 / um5 END AS r3 FROM pf
