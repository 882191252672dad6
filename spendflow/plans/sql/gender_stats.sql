-- Spend and rows per gender.
SELECT gender, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count
FROM txn_records
GROUP BY gender
