-- Spend, rows and distinct shoppers per UTC arrival day and city.
SELECT CAST(arrived_at AS DATE) AS day, city, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       count(*) AS count, count(DISTINCT user_id) AS users
FROM txn_records
GROUP BY ALL
