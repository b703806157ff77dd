-- Behaviour profile of each shopper.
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
)
SELECT *, CASE WHEN u7 = 0 THEN 0.0 ELSE u9 / u7 END AS r1 FROM uf
