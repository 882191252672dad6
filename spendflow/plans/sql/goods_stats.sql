-- Spend and rows per goods_type, ranked by total (desc, nulls last), ties by value (nulls last).
SELECT goods_type, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(*) AS count,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, goods_type ASC NULLS LAST) AS position
FROM txn_records
GROUP BY goods_type
