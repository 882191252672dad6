-- A batch's total over its six goods-type slots.
SELECT batch_id,
       CAST(coalesce(sum(amount) FILTER (WHERE goods_type IN ('交通', '餐饮', '娱乐', '教育', '住房', '其他')), 0)
            AS DECIMAL(28, 2)) AS total_amount
FROM txn_records
GROUP BY batch_id
