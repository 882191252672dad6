-- Spend per (city, payment) and the payment's share of the city's spend.
WITH m AS (
    SELECT city, payment, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count
    FROM txn_records GROUP BY ALL
)
SELECT *, CASE WHEN sum(total_amount) OVER (PARTITION BY city) <> 0
               THEN 100.0 * CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY city) AS DOUBLE) END AS share_pct
FROM m
