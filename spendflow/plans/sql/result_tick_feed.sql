-- Readable (16- or 20-element) result vectors as numbered, clock-labelled ticks.
WITH m AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM vector_messages
),
a AS (
    SELECT "partition", "offset", "timestamp", CAST(json_extract(doc, '$[*]') AS JSON[]) AS els
    FROM m WHERE json_type(doc) = 'ARRAY'
),
r AS (SELECT * FROM a WHERE len(els) IN (16, 20))
SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS tick,
       strftime("timestamp", '%H:%M:%S') AS label,
       CAST(len(els) AS INTEGER) AS slots,
       list_transform(els, lambda e: CASE
           WHEN json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
               CASE WHEN isnan(CAST(e AS DOUBLE)) OR isinf(CAST(e AS DOUBLE)) THEN 0.0 ELSE CAST(e AS DOUBLE) END
           WHEN json_type(e) = 'VARCHAR' THEN
               coalesce(CASE WHEN isnan(TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE))
                              OR isinf(TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE)) THEN 0.0
                             ELSE TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE) END, 0.0)
           ELSE 0.0 END) AS vector
FROM r
