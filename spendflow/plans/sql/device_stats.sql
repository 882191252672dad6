-- Rows per device.
SELECT device, count(*) AS count FROM txn_records GROUP BY device
