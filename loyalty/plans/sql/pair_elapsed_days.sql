-- Calendar span per group, time_stamp read as month-day of a non-leap year.
WITH d AS (
    SELECT user_id, seller_id AS merchant_id,
           CASE WHEN time_stamp IS NULL THEN NULL
                WHEN regexp_matches(time_stamp, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$')
                THEN make_date(2001, CAST(regexp_extract(time_stamp, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$', 1) AS INTEGER),
                                     CAST(regexp_extract(time_stamp, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$', 2) AS INTEGER))
                ELSE error('not a month-day date') END AS day
    FROM user_log
)
SELECT user_id, merchant_id, strftime(min(day), '%m%d') AS first_day, strftime(max(day), '%m%d') AS last_day,
       CAST(max(day) - min(day) AS INTEGER) AS span_days
FROM d GROUP BY user_id, merchant_id
