-- Neighbouring sightings further apart than 1000 km an hour allows.
WITH s AS (
    SELECT DISTINCT user_id, ts, t.city, lon, lat
    FROM txn_records t JOIN city_coords c ON t.city = c.city
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
),
p AS (
    SELECT *, lag(city) OVER w AS from_city, lag(ts) OVER w AS from_ts, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0
    FROM s WINDOW w AS (PARTITION BY user_id ORDER BY ts, city)
),
k AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS km
    FROM p WHERE city <> from_city
)
SELECT user_id, from_city, from_ts, city AS to_city, ts AS to_ts, km
FROM k WHERE km > 1000 * epoch_us(ts - from_ts) / 3.6e9
