-- Visits of every shopper: a new one starts after more than 30 minutes without a row.
WITH r AS (
    SELECT user_id, ts, batch_id, seq, any_value(action) AS action, any_value(amount) AS amount
    FROM txn_records WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, batch_id, seq) > INTERVAL 30 MINUTE, false) AS starts
    FROM r
),
n AS (
    SELECT *, CAST(1 + count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, batch_id, seq) AS BIGINT) AS session FROM s
)
SELECT user_id, session, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS actions,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       count(*) FILTER (action = 'pay') > 0 AS paid,
       count(*) FILTER (action = 'add_cart') > 0
           AND coalesce(max(ts) FILTER (action IN ('purchase', 'pay')) < max(ts) FILTER (action = 'add_cart'), true) AS abandoned
FROM n GROUP BY user_id, session
