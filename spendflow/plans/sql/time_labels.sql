-- Full, clock, file-stamp and asctime text of every distinct event time (UTC).
SELECT DISTINCT ts,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS "full",
       strftime(ts, '%H:%M:%S') AS clock,
       strftime(ts, '%Y%m%d_%H%M%S') AS stamp,
       strftime(ts, '%a %b ') || lpad(CAST(day(ts) AS VARCHAR), 2, ' ') || strftime(ts, ' %H:%M:%S %Y') AS asctime
FROM txn_records WHERE ts IS NOT NULL
