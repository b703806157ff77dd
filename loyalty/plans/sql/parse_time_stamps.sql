-- Every distinct time_stamp text with its hour, minute and time of day.
WITH ts AS (SELECT DISTINCT time_stamp FROM user_log),
parsed AS (
    SELECT time_stamp,
           CASE WHEN time_stamp IS NULL THEN NULL
                WHEN regexp_matches(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$')
                THEN CAST(regexp_extract(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', 1) AS INTEGER)
                ELSE error('unreadable time_stamp') END AS hour,
           CASE WHEN time_stamp IS NULL THEN NULL
                WHEN regexp_matches(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$')
                THEN CAST(regexp_extract(time_stamp, '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', 2) AS INTEGER)
                ELSE error('unreadable time_stamp') END AS minute
    FROM ts
)
SELECT time_stamp, hour, minute,
       CASE WHEN hour IS NULL THEN NULL ELSE make_timestamp(1900, 1, 1, hour, minute, 0) END AS event_time
FROM parsed
