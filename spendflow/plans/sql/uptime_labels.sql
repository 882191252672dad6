-- Whole seconds since the first arrival, as HH:MM:SS.
WITH b AS (SELECT batch_id, min(arrived_at) AS arrived_at FROM txn_records GROUP BY batch_id),
s AS (
    SELECT batch_id,
           CAST(floor((epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER ())) / 1000000) AS BIGINT) AS seconds
    FROM b
)
SELECT batch_id, seconds, printf('%02d:%02d:%02d', seconds // 3600, (seconds % 3600) // 60, seconds % 60) AS label
FROM s
