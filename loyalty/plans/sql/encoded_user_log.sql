-- The log with dictionary codes and actions shifted to 1-4.
WITH dict AS (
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
numbered AS (SELECT row_number() OVER () - 1 AS log_seq, * FROM user_log)
SELECT n.log_seq, u.code AS user_id, i.code AS item_id, c.code AS cat_id, m.code AS merchant_id,
       b.code AS brand_id,
       CASE WHEN n.action_type BETWEEN 0 AND 3 THEN n.action_type + 1 END AS action_type
FROM numbered n
JOIN dict u ON u.column_name = 'user_id' AND u.value = n.user_id
JOIN dict i ON i.column_name = 'item_id' AND i.value = n.item_id
JOIN dict c ON c.column_name = 'cat_id' AND c.value = n.cat_id
JOIN dict m ON m.column_name = 'merchant_id' AND m.value = n.seller_id
JOIN dict b ON b.column_name = 'brand_id' AND b.value = coalesce(n.brand_id, 0)
