-- Exactly ten trailing values per batch and slot, zero-padded, with clock labels.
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
),
w AS (
    SELECT batch_id, slot, member,
           list(total_amount ORDER BY arrived_at, batch_id) OVER t AS xs,
           list(strftime(arrived_at, '%H:%M:%S') ORDER BY arrived_at, batch_id) OVER t AS ls
    FROM spend
    WINDOW t AS (PARTITION BY slot ORDER BY arrived_at, batch_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT batch_id, slot, member,
       list_concat(list_transform(range(10 - len(xs)), lambda i: CAST(0 AS DECIMAL(28, 2))), xs) AS series,
       list_concat(list_transform(range(10 - len(ls)), lambda i: ''), ls) AS labels
FROM w
