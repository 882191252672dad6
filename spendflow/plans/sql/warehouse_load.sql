-- Distinct batches of topic and archive, totalled per day, city, goods type and payment method.
WITH s AS (
    SELECT "timestamp" AS sent, value AS text, false AS file FROM txn_messages
    UNION ALL
    SELECT modified_at, decode(content), true FROM archive_files
    WHERE split_part(path, '/', -2) = 'raw_data' AND path LIKE '%.json' AND split_part(path, '/', -1) NOT SIMILAR TO '[_.].*'
),
j AS (SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS doc FROM s),
b AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND NOT file THEN [doc]
                   WHEN json_type(doc) = 'ARRAY' THEN CAST(json_extract(doc, '$[*]') AS JSON[]) END AS els
    FROM j
),
r AS (
    SELECT sent, list_transform(els, lambda e: {
        'user_id': json_extract_string(e, '$.user_id'), 'name': json_extract_string(e, '$.name'),
        'phone': json_extract_string(e, '$.phone'), 'gender': json_extract_string(e, '$.gender'),
        'age_group': json_extract_string(e, '$.age_group'), 'city': json_extract_string(e, '$.city'),
        'device': json_extract_string(e, '$.device'), 'goods_type': json_extract_string(e, '$.goods_type'),
        'payment': json_extract_string(e, '$.payment'), 'action': json_extract_string(e, '$.action'),
        'amount': TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18, 2)),
        't1': json_extract_string(e, '$.timestamp'), 't2': json_extract_string(e, '$.consume_time'),
        't3': json_extract_string(e, '$.time')}) AS records
    FROM b WHERE els IS NOT NULL AND len(list_filter(els, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
d AS (SELECT records, min(sent) AS sent FROM r GROUP BY records),
u AS (SELECT sent, unnest(records) AS e FROM d),
t AS (
    SELECT CAST(coalesce(
               try_strptime(e.t1, '%Y-%m-%d %H:%M:%S'),
               try_strptime(regexp_replace(regexp_replace(trim(e.t2), '^[A-Za-z]+\s+', ''), '\s+', ' ', 'g'), '%b %d %H:%M:%S %Y'),
               try_strptime(strftime(sent, '%Y-%m-%d') || ' ' || e.t3, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day,
           e.city AS city, e.goods_type AS goods_type, e.payment AS payment, e.amount AS amount
    FROM u
)
SELECT day, city, goods_type, payment, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count
FROM t GROUP BY ALL
