-- Spend per batch and mapped city present in the batch, with coordinates.
SELECT t.batch_id, t.city, c.lon, c.lat, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM txn_records t JOIN city_coords c ON c.city = t.city
WHERE c.lon IS NOT NULL AND c.lat IS NOT NULL
GROUP BY t.batch_id, t.city, c.lon, c.lat
