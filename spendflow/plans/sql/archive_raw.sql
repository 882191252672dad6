-- What the raw-zone write holds per batch: arrival date and rows.
SELECT batch_id, CAST(arrived_at AS DATE) AS arrival_date, count(*) AS records
FROM txn_records GROUP BY ALL
