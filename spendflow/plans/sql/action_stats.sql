-- Rows per action.
SELECT action, count(*) AS count FROM txn_records GROUP BY action
