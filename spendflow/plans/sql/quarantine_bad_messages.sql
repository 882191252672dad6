-- Raw messages that are not a batch of records.
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM txn_messages
),
b AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN [doc]
                   WHEN json_type(doc) = 'ARRAY' THEN CAST(json_extract(doc, '$[*]') AS JSON[]) END AS els
    FROM m
)
SELECT topic, "partition", "offset", "timestamp", value,
       CASE WHEN doc IS NULL THEN 'not_json' ELSE 'not_records' END AS reason
FROM b
WHERE els IS NULL OR len(list_filter(els, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) > 0
