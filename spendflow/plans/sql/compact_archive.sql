-- Readable raw files per day of their last change, with their records and bytes.
WITH f AS (
    SELECT path, length, CAST(modified_at AS DATE) AS day, decode(content) AS text
    FROM archive_files
    WHERE split_part(path, '/', -2) = 'raw_data' AND path LIKE '%.json' AND split_part(path, '/', -1) NOT SIMILAR TO '[_.].*'
),
j AS (SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS doc FROM f),
e AS (SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN CAST(json_extract(doc, '$[*]') AS JSON[]) END AS els FROM j)
SELECT day, count(*) AS files, CAST(sum(len(els)) AS BIGINT) AS records, CAST(sum(length) AS BIGINT) AS source_bytes
FROM e WHERE els IS NOT NULL AND len(list_filter(els, lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0
GROUP BY day
