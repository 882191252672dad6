-- Bubble size per batch and mapped city: spend / 1000 clamped to 10..50.
WITH b AS (SELECT DISTINCT batch_id FROM txn_records),
c AS (SELECT city FROM city_coords WHERE lon IS NOT NULL AND lat IS NOT NULL),
s AS (SELECT batch_id, city, sum(amount) AS total FROM txn_records GROUP BY ALL),
j AS (
    SELECT b.batch_id, c.city, CAST(coalesce(s.total, 0) AS DECIMAL(28, 2)) AS total_amount
    FROM b CROSS JOIN c LEFT JOIN s ON s.batch_id = b.batch_id AND s.city = c.city
)
SELECT batch_id, city, total_amount, greatest(10.0, least(CAST(total_amount AS DOUBLE) / 1000.0, 50.0)) AS size
FROM j
