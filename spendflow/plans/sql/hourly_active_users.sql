-- Per arrival hour: rows and exact distinct users.
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS rows, count(DISTINCT user_id) AS users
FROM txn_records GROUP BY 1
