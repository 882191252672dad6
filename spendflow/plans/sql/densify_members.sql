-- Every full20 (dimension, member) per batch, 0 if unseen.
WITH batches AS (SELECT DISTINCT batch_id FROM txn_records),
members AS (SELECT DISTINCT dimension, member FROM slot_layouts WHERE layout = 'full20'),
sums AS (
    SELECT batch_id, 'city' AS dimension, city AS member, sum(amount) AS total FROM txn_records GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'gender', gender, sum(amount) FROM txn_records GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'payment', payment, sum(amount) FROM txn_records GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'goods_type', goods_type, sum(amount) FROM txn_records GROUP BY ALL
)
SELECT b.batch_id, m.dimension, m.member, CAST(coalesce(s.total, 0) AS DECIMAL(28, 2)) AS total_amount
FROM batches b
CROSS JOIN members m
LEFT JOIN sums s ON s.batch_id = b.batch_id AND s.dimension = m.dimension AND s.member = m.member
