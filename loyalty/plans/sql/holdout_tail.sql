-- Train rows split by position: the first floor(0.8 n) train, the rest validate.
WITH t AS (SELECT row_number() OVER () - 1 AS row_id FROM train_pairs),
n AS (SELECT count(*) AS n FROM t)
SELECT row_id, CASE WHEN row_id < floor(0.8 * n) THEN 'train' ELSE 'validation' END AS subset
FROM t, n
