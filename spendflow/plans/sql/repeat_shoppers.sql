-- Per arrival day: shoppers, those seen on an earlier day, and the latter's share of the spend.
WITH r AS (SELECT user_id, amount, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM txn_records),
f AS (SELECT user_id, min(day) AS first_day FROM r WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (
    SELECT r.day, count(DISTINCT r.user_id) AS shoppers,
           count(DISTINCT r.user_id) FILTER (WHERE first_day < r.day) AS repeat_shoppers,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE first_day < r.day), 0) AS DECIMAL(28, 2)) AS repeat_amount
    FROM r LEFT JOIN f USING (user_id) GROUP BY r.day)
SELECT *, CAST(repeat_amount AS DOUBLE) / nullif(CAST(total_amount AS DOUBLE), 0) AS repeat_share FROM t
