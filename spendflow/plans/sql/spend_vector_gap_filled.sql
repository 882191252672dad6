-- full20 spend per batch, with every batch number between a producer's
-- first and last batch present (missing ones all zero and marked filled).
WITH present AS (SELECT DISTINCT batch_id FROM txn_records),
bounds AS (
    SELECT batch_id // 1000000000 AS producer, min(batch_id) AS lo, max(batch_id) AS hi
    FROM present GROUP BY 1
),
batches AS (
    SELECT unnest(range(lo, hi + 1)) AS batch_id FROM bounds
),
slots AS (SELECT slot, dimension, member FROM slot_layouts WHERE layout = 'full20'),
sums AS (
    SELECT batch_id, 'city' AS dimension, city AS member, sum(amount) AS total FROM txn_records GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'gender', gender, sum(amount) FROM txn_records GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'payment', payment, sum(amount) FROM txn_records GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'goods_type', goods_type, sum(amount) FROM txn_records GROUP BY ALL
)
SELECT b.batch_id, s.slot, s.dimension, s.member,
       CAST(coalesce(m.total, 0) AS DECIMAL(28, 2)) AS total_amount,
       b.batch_id NOT IN (SELECT batch_id FROM present) AS filled
FROM batches b
CROSS JOIN slots s
LEFT JOIN sums m ON m.batch_id = b.batch_id AND m.dimension = s.dimension AND m.member = s.member
