-- full20 spend and matching rows per hour of event time.
WITH w AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
    FROM txn_records WHERE ts IS NOT NULL
),
windows AS (SELECT DISTINCT window_start FROM w),
slots AS (SELECT slot, dimension, member FROM slot_layouts WHERE layout = 'full20'),
sums AS (
    SELECT window_start, 'city' AS dimension, city AS member, sum(amount) AS total, count(*) AS n FROM w GROUP BY ALL
    UNION ALL SELECT window_start, 'gender', gender, sum(amount), count(*) FROM w GROUP BY ALL
    UNION ALL SELECT window_start, 'payment', payment, sum(amount), count(*) FROM w GROUP BY ALL
    UNION ALL SELECT window_start, 'goods_type', goods_type, sum(amount), count(*) FROM w GROUP BY ALL
)
SELECT b.window_start, s.slot, s.dimension, s.member,
       CAST(coalesce(m.total, 0) AS DECIMAL(28, 2)) AS total_amount, coalesce(m.n, 0) AS rows
FROM windows b CROSS JOIN slots s
LEFT JOIN sums m ON m.window_start = b.window_start AND m.dimension = s.dimension AND m.member = s.member
