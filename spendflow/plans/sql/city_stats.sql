-- Spend and rows per city, ranked by total (desc, nulls last), ties by value (nulls last).
SELECT city, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, city ASC NULLS LAST) AS position
FROM txn_records
GROUP BY city
