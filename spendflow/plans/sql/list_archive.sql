-- Each zone's data files in name order.
WITH f AS (
    SELECT *, string_split(path, '/')[-2] AS zone, string_split(path, '/')[-1] AS name FROM archive_files
),
d AS (
    SELECT * FROM f
    WHERE zone IN ('raw_data', 'processed', 'warehouse', 'analytics', 'checkpoint')
      AND length > 0 AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
)
SELECT zone, name, length, modified_at, row_number() OVER (PARTITION BY zone ORDER BY name, path) AS position
FROM d
