-- Versions of every shopper's attributes with the time from and to which each held.
WITH r AS (
    SELECT user_id, arrived_at, batch_id, seq,
           last_value(gender IGNORE NULLS) OVER w AS gender, last_value(age_group IGNORE NULLS) OVER w AS age_group,
           last_value(city IGNORE NULLS) OVER w AS city, last_value(device IGNORE NULLS) OVER w AS device
    FROM txn_records WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, batch_id, seq)
),
m AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY user_id, arrived_at ORDER BY batch_id DESC, seq DESC) = 1
),
c AS (
    SELECT *, row(gender, age_group, city, device) AS now, lag(row(gender, age_group, city, device)) OVER w AS before,
           row_number() OVER w AS n
    FROM m WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at)
),
v AS (SELECT * FROM c WHERE n = 1 OR now IS DISTINCT FROM before)
SELECT user_id, row_number() OVER w AS version, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to,
       gender, age_group, city, device
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at)
