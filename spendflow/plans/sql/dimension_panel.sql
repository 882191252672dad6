-- The city series of each readable result vector, slots addressed through the layout.
WITH m AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM vector_messages
),
a AS (
    SELECT "partition", "offset", "timestamp", CAST(json_extract(doc, '$[*]') AS JSON[]) AS els
    FROM m WHERE json_type(doc) = 'ARRAY'
),
r AS (
    SELECT *, CASE WHEN len(els) = 20 THEN 'full20' ELSE 'compact16' END AS layout
    FROM a WHERE len(els) IN (16, 20)
),
p AS (
    SELECT r."partition", r."offset", r."timestamp", l.member, r.els[l.slot] AS e
    FROM r JOIN slot_layouts l ON l.layout = r.layout AND l.dimension = 'city'
)
SELECT "partition", "offset", "timestamp", member,
       CASE
           WHEN json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
               CASE WHEN isnan(CAST(e AS DOUBLE)) OR isinf(CAST(e AS DOUBLE)) THEN 0.0 ELSE CAST(e AS DOUBLE) END
           WHEN json_type(e) = 'VARCHAR' THEN
               coalesce(CASE WHEN isnan(TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE))
                              OR isinf(TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE)) THEN 0.0
                             ELSE TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE) END, 0.0)
           ELSE 0.0 END AS value
FROM p
