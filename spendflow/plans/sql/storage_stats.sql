-- File count and KB (half up, 2 decimals) per zone except checkpoint; zeros when empty.
WITH f AS (
    SELECT *, string_split(path, '/')[-2] AS zone, string_split(path, '/')[-1] AS name FROM archive_files
),
d AS (
    SELECT * FROM f
    WHERE zone IN ('raw_data', 'processed', 'warehouse', 'analytics', 'checkpoint')
      AND length > 0 AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
),
z AS (SELECT unnest(['raw_data', 'processed', 'warehouse', 'analytics']) AS zone)
SELECT z.zone, count(d.path) AS files,
       CAST((2 * 100 * CAST(coalesce(sum(d.length), 0) AS HUGEINT) + 1024) // 2048 AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(20,2)) AS size_kb
FROM z LEFT JOIN d ON d.zone = z.zone
GROUP BY z.zone
