-- Per-batch 20-slot vectors numbered in arrival order, with clock label and payload.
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
v AS (
    SELECT batch_id, arrived_at, strftime(latest_ts, '%H:%M:%S') AS label,
           list(total_amount ORDER BY slot) AS amounts
    FROM spend GROUP BY batch_id, arrived_at, latest_ts
),
t AS (SELECT row_number() OVER (ORDER BY arrived_at, batch_id) AS tick, * FROM v)
SELECT tick, batch_id, label,
       list_transform(amounts, lambda x: CAST(x AS DOUBLE)) AS vector,
       '{"data":[' || coalesce('"' || label || '"', 'null') || ','
           || array_to_string(list_transform(amounts, lambda x: CAST(x AS VARCHAR)), ',')
           || '],"count":' || CAST(tick AS VARCHAR) || '}' AS payload
FROM t
