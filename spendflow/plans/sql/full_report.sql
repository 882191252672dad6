-- Seven one-dimension breakdowns and the overview, long form.
WITH t AS (SELECT * FROM txn_records),
o AS (
    SELECT count(*) AS n, sum(amount) AS total, count(amount) AS priced,
           count(DISTINCT user_id) AS users, count(DISTINCT city) AS cities
    FROM t
)
SELECT 'city' AS section, city AS member, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(NULL AS DOUBLE) AS avg_amount, count(*) AS count, CAST(NULL AS BIGINT) AS users, CAST(NULL AS BIGINT) AS cities
FROM t GROUP BY city
UNION ALL
SELECT 'gender', gender, CAST(sum(amount) AS DECIMAL(28, 2)), NULL, count(*), NULL, NULL FROM t GROUP BY gender
UNION ALL
SELECT 'payment', payment, CAST(sum(amount) AS DECIMAL(28, 2)), NULL, count(*), NULL, NULL FROM t GROUP BY payment
UNION ALL
SELECT 'goods_type', goods_type, CAST(sum(amount) AS DECIMAL(28, 2)), NULL, count(*), NULL, NULL FROM t GROUP BY goods_type
UNION ALL
SELECT 'age_group', age_group, NULL,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END, count(*), NULL, NULL
FROM t GROUP BY age_group
UNION ALL
SELECT 'device', device, NULL, NULL, count(*), NULL, NULL FROM t GROUP BY device
UNION ALL
SELECT 'action', action, NULL, NULL, count(*), NULL, NULL FROM t GROUP BY action
UNION ALL
SELECT 'overview', NULL, CAST(total AS DECIMAL(28, 2)),
       CASE WHEN priced > 0 THEN CAST(
           CAST(sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + priced) // (2 * priced)) AS DECIMAL(38, 0)) * 0.01
           AS DOUBLE) END,
       n, users, cities
FROM o
