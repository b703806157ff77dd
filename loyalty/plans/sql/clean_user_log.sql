-- The cleaned log: position in log order, merchant renamed, brand defaulted,
-- time_stamp read as hour and minute on 1900-01-01.
WITH numbered AS (
    SELECT row_number() OVER () - 1 AS log_seq, * FROM user_log
)
SELECT log_seq, user_id, item_id, cat_id, seller_id AS merchant_id,
       coalesce(brand_id, 0) AS brand_id,
       CASE
           WHEN time_stamp IS NULL THEN NULL
           WHEN regexp_matches(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$')
           THEN make_timestamp(1900, 1, 1,
                               CAST(regexp_extract(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', 1) AS BIGINT),
                               CAST(regexp_extract(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', 2) AS BIGINT), 0)
           ELSE error('unreadable time_stamp')
       END AS event_time,
       action_type
FROM numbered
