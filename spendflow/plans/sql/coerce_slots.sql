-- Slots 1..20 of every JSON-array result message; unreadable slots read 0.
WITH m AS (
    SELECT "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM vector_messages
),
a AS (
    SELECT "partition", "offset", CAST(json_extract(doc, '$[*]') AS JSON[]) AS els
    FROM m WHERE json_type(doc) = 'ARRAY'
),
s AS (SELECT a.*, CAST(i AS INTEGER) AS slot, els[i] AS e FROM a, range(1, 21) t(i)),
v AS (
    SELECT "partition", "offset", slot,
           CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e AS DOUBLE)
                WHEN json_type(e) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE) END AS x
    FROM s
)
SELECT "partition", "offset", slot,
       CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 0.0 ELSE x END AS value
FROM v
