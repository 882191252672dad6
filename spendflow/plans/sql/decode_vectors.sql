-- Elements of every all-numeric result message, positioned.
WITH m AS (
    SELECT "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM vector_messages
),
a AS (
    SELECT "partition", "offset", CAST(json_extract(doc, '$[*]') AS JSON[]) AS els
    FROM m WHERE json_type(doc) = 'ARRAY'
),
ok AS (
    SELECT * FROM a
    WHERE len(list_filter(els, lambda e: json_type(e) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) = 0
)
SELECT "partition", "offset", CAST(generate_subscripts(els, 1) AS INTEGER) AS position,
       CAST(unnest(els) AS DOUBLE) AS value
FROM ok
