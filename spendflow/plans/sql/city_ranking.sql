-- The eight listed cities ranked by batch spend, smallest first, ties by slot.
WITH slots AS (SELECT slot, dimension, member FROM slot_layouts WHERE layout = 'full20'),
batches AS (SELECT batch_id, min(arrived_at) AS arrived_at, max(ts) AS latest_ts FROM txn_records GROUP BY batch_id),
sums AS (
    SELECT batch_id, 'city' AS dimension, city AS member, sum(amount) AS total FROM txn_records GROUP BY ALL
    UNION ALL SELECT batch_id, 'gender', gender, sum(amount) FROM txn_records GROUP BY ALL
    UNION ALL SELECT batch_id, 'payment', payment, sum(amount) FROM txn_records GROUP BY ALL
    UNION ALL SELECT batch_id, 'goods_type', goods_type, sum(amount) FROM txn_records GROUP BY ALL
),
spend AS (
    SELECT b.batch_id, b.arrived_at, b.latest_ts, s.slot, s.dimension, s.member,
           CAST(coalesce(m.total, 0) AS DECIMAL(28, 2)) AS total_amount
    FROM batches b CROSS JOIN slots s
    LEFT JOIN sums m ON m.batch_id = b.batch_id AND m.dimension = s.dimension AND m.member = s.member
)
SELECT batch_id, member AS city, total_amount,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY total_amount, slot) AS INTEGER) AS rank
FROM spend WHERE dimension = 'city'
