-- Records of the readable raw-zone JSON files.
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
r AS (SELECT path, unnest(els) AS e, generate_subscripts(els, 1) - 1 AS seq FROM ok)
SELECT path, CAST(seq AS BIGINT) AS seq,
       json_extract_string(e, '$.user_id') AS user_id,
       json_extract_string(e, '$.gender') AS gender,
       json_extract_string(e, '$.age_group') AS age_group,
       json_extract_string(e, '$.city') AS city,
       json_extract_string(e, '$.device') AS device,
       json_extract_string(e, '$.goods_type') AS goods_type,
       CASE WHEN json_type(e, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18, 2)) END AS amount,
       json_extract_string(e, '$.payment') AS payment,
       json_extract_string(e, '$.action') AS action,
       try_strptime(json_extract_string(e, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS ts
FROM r
