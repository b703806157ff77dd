-- Earliest and latest time of day per group and the hours between them.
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
)
SELECT user_id, merchant_id,
       CASE WHEN min(minute_of_day) IS NULL THEN NULL
            ELSE make_timestamp(1900, 1, 1, min(minute_of_day) // 60, min(minute_of_day) % 60, 0) END AS first_time,
       CASE WHEN max(minute_of_day) IS NULL THEN NULL
            ELSE make_timestamp(1900, 1, 1, max(minute_of_day) // 60, max(minute_of_day) % 60, 0) END AS last_time,
       (max(minute_of_day) - min(minute_of_day)) / 60.0 AS um9
FROM log GROUP BY user_id, merchant_id
