-- Cumulative goods-slot spend, batches and rows in arrival order.
WITH b AS (
    SELECT batch_id, min(arrived_at) AS arrived_at,
           coalesce(sum(amount) FILTER (WHERE goods_type IN ('交通', '餐饮', '娱乐', '教育', '住房', '其他')), 0) AS amt,
           count(*) AS n
    FROM txn_records GROUP BY batch_id
)
SELECT batch_id,
       CAST(sum(amt) OVER w AS DECIMAL(28, 2)) AS cumulative_amount,
       row_number() OVER w AS cumulative_batches,
       CAST(sum(n) OVER w AS BIGINT) AS cumulative_rows
FROM b
WINDOW w AS (ORDER BY arrived_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
