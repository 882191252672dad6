-- Missing dimensions become '未知', missing amounts 0.00.
SELECT batch_id, seq,
       coalesce(user_id, '未知') AS user_id, coalesce(gender, '未知') AS gender,
       coalesce(age_group, '未知') AS age_group, coalesce(city, '未知') AS city,
       coalesce(device, '未知') AS device, coalesce(goods_type, '未知') AS goods_type,
       coalesce(payment, '未知') AS payment, coalesce(action, '未知') AS action,
       CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount, ts, arrived_at
FROM txn_records
