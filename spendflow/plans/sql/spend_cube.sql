-- Totals and distinct users for all 32 subsets of five dimensions.
WITH r AS (SELECT CAST(arrived_at AS DATE) AS day, city, gender, payment, goods_type, amount, user_id FROM txn_records)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(payment) = 0 THEN 'payment' END,
                 CASE WHEN grouping(goods_type) = 0 THEN 'goods_type' END) AS dims,
       day, city, gender, payment, goods_type,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count, count(DISTINCT user_id) AS users
FROM r GROUP BY CUBE (day, city, gender, payment, goods_type)
