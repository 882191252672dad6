-- The ten users with the largest total spend, ties by user id.
WITH u AS (
    SELECT user_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count
    FROM txn_records WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, user_id) AS INTEGER) AS rank, *
FROM u ORDER BY total_amount DESC NULLS LAST, user_id LIMIT 10
