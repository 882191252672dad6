-- The forgiving report over records with unknowns filled.
WITH t AS (
    SELECT coalesce(user_id, '未知') AS user_id, coalesce(city, '未知') AS city, coalesce(gender, '未知') AS gender,
           coalesce(payment, '未知') AS payment, coalesce(goods_type, '未知') AS goods_type,
           coalesce(age_group, '未知') AS age_group, coalesce(device, '未知') AS device,
           coalesce(action, '未知') AS action, coalesce(amount, 0) AS amount
    FROM txn_records
),
o AS (
    SELECT count(*) AS n, coalesce(sum(amount), 0) AS total,
           count(DISTINCT user_id) AS users, count(DISTINCT city) AS cities
    FROM t
)
SELECT 'city' AS section, city AS member, CAST(sum(amount) AS DECIMAL(28, 2)) AS value FROM t GROUP BY city
UNION ALL SELECT 'gender', gender, CAST(sum(amount) AS DECIMAL(28, 2)) FROM t GROUP BY gender
UNION ALL SELECT 'payment', payment, CAST(sum(amount) AS DECIMAL(28, 2)) FROM t GROUP BY payment
UNION ALL SELECT 'goods_type', goods_type, CAST(sum(amount) AS DECIMAL(28, 2)) FROM t GROUP BY goods_type
UNION ALL SELECT 'age_group', age_group, CAST(sum(amount) AS DECIMAL(28, 2)) FROM t GROUP BY age_group
UNION ALL SELECT 'device', device, CAST(count(*) AS DECIMAL(28, 2)) FROM t GROUP BY device
UNION ALL SELECT 'action', action, CAST(count(*) AS DECIMAL(28, 2)) FROM t GROUP BY action
UNION ALL SELECT 'overview', 'total_count', CAST(n AS DECIMAL(28, 2)) FROM o
UNION ALL SELECT 'overview', 'total_amount', CAST(total AS DECIMAL(28, 2)) FROM o
UNION ALL SELECT 'overview', 'avg_amount',
       CASE WHEN n > 0 THEN CAST(
           CAST(sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01
           AS DECIMAL(28, 2)) ELSE 0 END FROM o
UNION ALL SELECT 'overview', 'unique_users', CAST(users AS DECIMAL(28, 2)) FROM o
UNION ALL SELECT 'overview', 'active_cities', CAST(cities AS DECIMAL(28, 2)) FROM o
