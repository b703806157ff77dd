-- merchant negative count
SELECT merchant_id, CAST(count(*) AS BIGINT) AS m10 FROM pair_samples WHERE label = -1 GROUP BY merchant_id
