-- Dashboard cards after each batch.
WITH b AS (
    SELECT batch_id, min(arrived_at) AS arrived_at, coalesce(sum(amount), 0) AS amt, count(*) AS n,
           count(DISTINCT user_id) AS users, count(DISTINCT city) AS cities
    FROM txn_records GROUP BY batch_id
),
c AS (
    SELECT batch_id,
           CAST(sum(n) OVER w AS BIGINT) AS cumulative_rows,
           CAST(sum(amt) OVER w AS DECIMAL(28, 2)) AS cumulative_amount,
           users AS batch_users, cities AS batch_cities,
           CAST(floor((epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER ())) / 1000000) AS BIGINT) AS uptime_seconds
    FROM b
    WINDOW w AS (ORDER BY arrived_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN uptime_seconds <> 0 THEN CAST(cumulative_rows AS DOUBLE) / uptime_seconds END AS rows_per_second
FROM c
