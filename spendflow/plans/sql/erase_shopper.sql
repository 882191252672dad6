-- Records that each readable raw file loses and keeps when the shopper with the most records is erased.
WITH f AS (
    SELECT path, string_split(path, '/')[-2] AS zone, string_split(path, '/')[-1] AS name,
           decode(content) AS text
    FROM archive_files
),
j AS (
    SELECT path, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS doc
    FROM f
    WHERE zone = 'raw_data' AND ends_with(name, '.json') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
),
a AS (
    SELECT path, CAST(json_extract(doc, '$[*]') AS JSON[]) AS els FROM j WHERE json_type(doc) = 'ARRAY'
),
ok AS (SELECT * FROM a WHERE len(list_filter(els, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0),
r AS (
    SELECT path, translate(json_extract_string(e, '$.user_id'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
    FROM (SELECT path, unnest(els) AS e FROM ok)
),
most AS (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
SELECT path, count(*) FILTER (id = (FROM most)) AS removed, count(*) FILTER (id IS DISTINCT FROM (FROM most)) AS remaining
FROM r
GROUP BY path
HAVING count(*) FILTER (id = (FROM most)) > 0
