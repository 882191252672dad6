-- Goods-type breakdown ranked by total spend, descending.
SELECT goods_type AS member, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, goods_type ASC NULLS LAST) AS position
FROM txn_records
GROUP BY goods_type
