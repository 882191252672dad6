-- Per non-null user: total spend, rows and the feature pair.
SELECT user_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, CAST(count(*) AS DOUBLE) AS action_num,
       [CAST(coalesce(sum(amount), 0) AS DOUBLE), CAST(count(*) AS DOUBLE)] AS features
FROM txn_records WHERE user_id IS NOT NULL GROUP BY user_id
