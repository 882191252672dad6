-- Total rows, amount and distinct batches.
SELECT count(*) AS total_rows, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       count(DISTINCT batch_id) AS total_batches
FROM txn_records
