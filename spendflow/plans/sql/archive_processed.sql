-- The per-batch 20-slot spend rows written to the processed zone.
WITH batches AS (SELECT DISTINCT batch_id FROM txn_records),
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
       CAST(coalesce(m.total, 0) AS DECIMAL(28, 2)) AS total_amount
FROM batches b
CROSS JOIN slots s
LEFT JOIN sums m ON m.batch_id = b.batch_id AND m.dimension = s.dimension AND m.member = s.member
