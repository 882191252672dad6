-- The nine reporting columns, amount as double.
SELECT user_id, gender, age_group, city, device, goods_type, CAST(amount AS DOUBLE) AS amount, payment, action
FROM txn_records
