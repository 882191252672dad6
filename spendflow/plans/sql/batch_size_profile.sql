-- Per producer: batches, numbering gaps, redeliveries and batch sizes.
WITH r AS (SELECT batch_id, seq, count(*) AS copies FROM txn_records GROUP BY ALL),
b AS (SELECT batch_id, count(*) AS records, max(copies) AS copies FROM r GROUP BY batch_id)
SELECT batch_id // 1000000000 AS producer,
       count(*) AS batches,
       max(batch_id) - min(batch_id) + 1 - count(*) AS missing_batches,
       count(*) FILTER (WHERE copies > 1) AS redelivered_batches,
       sum(records) AS records,
       min(records) AS min_records,
       max(records) AS max_records,
       count(*) FILTER (WHERE records > 500) AS batches_over_500
FROM b GROUP BY 1
