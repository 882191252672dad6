-- Messages, unreadable ones, records, missing amounts and spend per topic and hour.
WITH j AS (
    SELECT topic, date_trunc('hour', "timestamp") AS hour, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM txn_messages
),
e AS (
    SELECT topic, hour, CASE WHEN json_type(doc) = 'OBJECT' THEN [doc]
                             WHEN json_type(doc) = 'ARRAY' THEN CAST(json_extract(doc, '$[*]') AS JSON[]) END AS els
    FROM j
),
g AS (
    SELECT *, els IS NOT NULL AND len(list_filter(els, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0 AS good FROM e
),
a AS (
    SELECT topic, hour, TRY_CAST(json_extract_string(unnest(els), '$.amount') AS DECIMAL(18, 2)) AS amount FROM g WHERE good
),
r AS (
    SELECT topic, hour, count(*) AS records, count(*) - count(amount) AS no_amount, sum(amount) AS total_amount
    FROM a GROUP BY ALL
),
m AS (SELECT topic, hour, count(*) AS messages, count(*) FILTER (NOT good) AS bad_messages FROM g GROUP BY ALL)
SELECT m.topic, m.hour, messages, bad_messages, coalesce(records, 0) AS records, coalesce(no_amount, 0) AS no_amount,
       CAST(total_amount AS DECIMAL(28, 2)) AS total_amount, coalesce(records, 0) / 3600 AS records_per_second
FROM m LEFT JOIN r ON m.topic = r.topic AND m.hour = r.hour
