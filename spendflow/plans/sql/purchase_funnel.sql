-- Distinct shoppers per goods type who pass the stages in order, each no earlier than the one before.
WITH r AS (SELECT DISTINCT user_id, goods_type, action, ts FROM txn_records WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, goods_type, min(ts) AS t FROM r WHERE action = 'view' GROUP BY ALL),
s2 AS (SELECT r.user_id, r.goods_type, min(ts) AS t FROM r JOIN s1 ON r.user_id = s1.user_id
       AND r.goods_type IS NOT DISTINCT FROM s1.goods_type AND ts >= t WHERE action = 'click' GROUP BY ALL),
s3 AS (SELECT r.user_id, r.goods_type, min(ts) AS t FROM r JOIN s2 ON r.user_id = s2.user_id
       AND r.goods_type IS NOT DISTINCT FROM s2.goods_type AND ts >= t WHERE action = 'add_cart' GROUP BY ALL),
s4 AS (SELECT r.user_id, r.goods_type, min(ts) AS t FROM r JOIN s3 ON r.user_id = s3.user_id
       AND r.goods_type IS NOT DISTINCT FROM s3.goods_type AND ts >= t WHERE action = 'purchase' GROUP BY ALL),
s5 AS (SELECT r.user_id, r.goods_type, min(ts) AS t FROM r JOIN s4 ON r.user_id = s4.user_id
       AND r.goods_type IS NOT DISTINCT FROM s4.goods_type AND ts >= t WHERE action = 'pay' GROUP BY ALL),
reached AS (
    SELECT 1 AS stage, goods_type FROM s1 UNION ALL SELECT 2, goods_type FROM s2 UNION ALL SELECT 3, goods_type FROM s3
    UNION ALL SELECT 4, goods_type FROM s4 UNION ALL SELECT 5, goods_type FROM s5
),
n AS (SELECT goods_type, stage, count(*) AS users FROM reached GROUP BY ALL),
g AS (SELECT DISTINCT goods_type FROM txn_records),
a AS (SELECT * FROM (VALUES (1, 'view'), (2, 'click'), (3, 'add_cart'), (4, 'purchase'), (5, 'pay')) AS a(stage, action)),
u AS (
    SELECT g.goods_type, a.stage, a.action, coalesce(n.users, 0) AS users
    FROM g CROSS JOIN a LEFT JOIN n ON n.stage = a.stage AND n.goods_type IS NOT DISTINCT FROM g.goods_type
)
SELECT *, users / nullif(first_value(users) OVER (PARTITION BY goods_type ORDER BY stage), 0) AS share FROM u
