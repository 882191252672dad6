-- Spend of female shoppers per batch, 0 when none.
SELECT batch_id,
       CAST(coalesce(sum(amount) FILTER (WHERE gender = '女'), 0) AS DECIMAL(28, 2)) AS total_amount
FROM txn_records
GROUP BY batch_id
