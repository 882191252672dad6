-- Unrounded mean of non-null amounts and rows per age group.
SELECT age_group,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_amount,
       count(*) AS count
FROM txn_records
GROUP BY age_group
