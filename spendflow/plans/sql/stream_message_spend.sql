-- Per readable legacy message and compact16 slot: the message's own spend.
WITH m AS (
    SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM txn_messages WHERE topic = 'shop.txn.legacy'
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
r AS (SELECT topic, "partition", "offset", unnest(els) AS e FROM good),
fields AS (
    SELECT topic, "partition", "offset",
           json_extract_string(e, '$.city') AS city, json_extract_string(e, '$.gender') AS gender,
           json_extract_string(e, '$.payment') AS payment, json_extract_string(e, '$.goods_type') AS goods_type,
           TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18, 2)) AS amount
    FROM r
),
sums AS (
    SELECT topic, "partition", "offset", 'city' AS dimension, city AS member, sum(amount) AS total FROM fields GROUP BY ALL
    UNION ALL SELECT topic, "partition", "offset", 'gender', gender, sum(amount) FROM fields GROUP BY ALL
    UNION ALL SELECT topic, "partition", "offset", 'payment', payment, sum(amount) FROM fields GROUP BY ALL
    UNION ALL SELECT topic, "partition", "offset", 'goods_type', goods_type, sum(amount) FROM fields GROUP BY ALL
),
slots AS (SELECT slot, dimension, member FROM slot_layouts WHERE layout = 'compact16')
SELECT g."partition", g."offset", s.slot, s.member,
       CAST(coalesce(x.total, 0) AS DECIMAL(28, 2)) AS total_amount
FROM good g CROSS JOIN slots s
LEFT JOIN sums x ON x.topic = g.topic AND x."partition" = g."partition" AND x."offset" = g."offset"
                AND x.dimension = s.dimension AND x.member = s.member
