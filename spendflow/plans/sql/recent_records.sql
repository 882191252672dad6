-- The newest 1,000 rows by arrival order.
SELECT row_number() OVER (ORDER BY arrived_at DESC, batch_id DESC, seq DESC) AS position, *
FROM txn_records
ORDER BY arrived_at DESC, batch_id DESC, seq DESC
LIMIT 1000
