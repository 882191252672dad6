-- The three record shapes bound to the canonical schema by key name.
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
       json_extract_string(e, '$.user_id') AS user_id,
       json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.phone') AS phone,
       json_extract_string(e, '$.gender') AS gender,
       json_extract_string(e, '$.age_group') AS age_group,
       json_extract_string(e, '$.city') AS city,
       json_extract_string(e, '$.device') AS device,
       json_extract_string(e, '$.goods_type') AS goods_type,
       TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18, 2)) AS amount,
       json_extract_string(e, '$.payment') AS payment,
       json_extract_string(e, '$.action') AS action,
       coalesce(
           try_strptime(json_extract_string(e, '$.timestamp'), '%Y-%m-%d %H:%M:%S'),
           try_strptime(regexp_replace(regexp_replace(trim(json_extract_string(e, '$.consume_time')),
                        '^[A-Za-z]+\s+', ''), '\s+', ' ', 'g'), '%b %d %H:%M:%S %Y'),
           try_strptime(strftime("timestamp", '%Y-%m-%d') || ' ' || json_extract_string(e, '$.time'),
                        '%Y-%m-%d %H:%M:%S')
       ) AS ts
FROM r
