-- The four spend dimensions and numeric amount of each decoded record.
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM txn_messages
),
b AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN [doc]
                   WHEN json_type(doc) = 'ARRAY' THEN CAST(json_extract(doc, '$[*]') AS JSON[]) END AS els
    FROM m
),
good AS (
    SELECT * FROM b
    WHERE els IS NOT NULL AND len(list_filter(els, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
r AS (
    SELECT topic, "partition", "offset", "timestamp", unnest(els) AS e, generate_subscripts(els, 1) - 1 AS seq
    FROM good
)
SELECT topic, "partition", "offset", CAST(seq AS BIGINT) AS seq,
       json_extract_string(e, '$.gender') AS gender,
       json_extract_string(e, '$.city') AS city,
       json_extract_string(e, '$.goods_type') AS goods_type,
       json_extract_string(e, '$.payment') AS payment,
       TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18, 2)) AS amount
FROM r
