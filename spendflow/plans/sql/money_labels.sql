-- Per-city spend with a whole-yuan label.
SELECT city, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       '¥' || format('{:,}', CAST(round(sum(amount), 0) AS HUGEINT)) AS label
FROM txn_records
WHERE city IS NOT NULL
GROUP BY city
HAVING count(amount) > 0
