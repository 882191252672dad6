-- Per arrival hour: rows, timed rows, late (> 60 s) and early rows, worst lateness.
WITH t AS (
    SELECT date_trunc('hour', arrived_at) AS arrival_hour,
           CAST(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag, ts
    FROM txn_records
)
SELECT arrival_hour, count(*) AS rows, count(ts) AS timed_rows,
       count(*) FILTER (WHERE lag > 60) AS late_rows, count(*) FILTER (WHERE lag < 0) AS early_rows,
       max(lag) AS max_lateness_seconds
FROM t GROUP BY arrival_hour
