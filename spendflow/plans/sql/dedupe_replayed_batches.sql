-- One row per record key with its number of copies.
SELECT batch_id, seq, any_value(user_id) AS user_id, any_value(name) AS name, any_value(phone) AS phone,
       any_value(gender) AS gender, any_value(age_group) AS age_group, any_value(city) AS city,
       any_value(device) AS device, any_value(goods_type) AS goods_type, any_value(amount) AS amount,
       any_value(payment) AS payment, any_value(action) AS action, any_value(ts) AS ts,
       any_value(arrived_at) AS arrived_at, count(*) AS copies
FROM txn_records
GROUP BY batch_id, seq
