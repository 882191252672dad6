-- One status row: recent-history overview, history size, storage per zone.
WITH f AS (
    SELECT *, string_split(path, '/')[-2] AS zone, string_split(path, '/')[-1] AS name FROM archive_files
),
d AS (
    SELECT * FROM f
    WHERE zone IN ('raw_data', 'processed', 'warehouse', 'analytics', 'checkpoint')
      AND length > 0 AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
),
r AS (SELECT * FROM txn_records ORDER BY arrived_at DESC, batch_id DESC, seq DESC LIMIT 1000),
o AS (
    SELECT count(*) AS n, sum(amount) AS total, count(amount) AS priced,
           count(DISTINCT user_id) AS users, count(DISTINCT city) AS cities
    FROM r
),
s AS (
    SELECT count(*) FILTER (WHERE zone = 'raw_data') AS raw_files,
           coalesce(sum(length) FILTER (WHERE zone = 'raw_data'), 0) AS raw_bytes,
           count(*) FILTER (WHERE zone = 'processed') AS processed_files,
           coalesce(sum(length) FILTER (WHERE zone = 'processed'), 0) AS processed_bytes,
           count(*) FILTER (WHERE zone = 'analytics') AS analytics_files,
           coalesce(sum(length) FILTER (WHERE zone = 'analytics'), 0) AS analytics_bytes,
           count(*) FILTER (WHERE zone = 'warehouse') AS warehouse_files,
           coalesce(sum(length) FILTER (WHERE zone = 'warehouse'), 0) AS warehouse_bytes
    FROM d
)
SELECT n AS history_rows, n AS total_count, CAST(total AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN priced > 0 THEN CAST(
           CAST(sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + priced) // (2 * priced)) AS DECIMAL(38, 0)) * 0.01
           AS DECIMAL(20, 2)) END AS avg_amount,
       users AS unique_users, cities AS active_cities,
       raw_files, CAST((200 * CAST(raw_bytes AS HUGEINT) + 1024) // 2048 AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(20, 2)) AS raw_kb,
       processed_files, CAST((200 * CAST(processed_bytes AS HUGEINT) + 1024) // 2048 AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(20, 2)) AS processed_kb,
       analytics_files, CAST((200 * CAST(analytics_bytes AS HUGEINT) + 1024) // 2048 AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(20, 2)) AS analytics_kb,
       warehouse_files, CAST((200 * CAST(warehouse_bytes AS HUGEINT) + 1024) // 2048 AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(20, 2)) AS warehouse_kb
FROM o, s
