-- Rows, total, mean rounded half up to cents, exact distinct users and cities.
WITH t AS (
    SELECT count(*) AS n, sum(amount) AS total, count(amount) AS priced,
           count(DISTINCT user_id) AS users, count(DISTINCT city) AS cities
    FROM txn_records
)
SELECT n AS total_count,
       CAST(total AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN priced > 0 THEN CAST(
           CAST(sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + priced) // (2 * priced)) AS DECIMAL(38, 0)) * 0.01
           AS DECIMAL(20, 2)) END AS avg_amount,
       users AS unique_users,
       cities AS active_cities
FROM t
