-- Per user and week: the payment method with the most spend in each half of the week, and whether it changed.
WITH r AS (SELECT user_id, payment, amount, timezone('UTC', arrived_at) AS seen FROM txn_records
           WHERE user_id IS NOT NULL AND payment IS NOT NULL),
w AS (SELECT *, CAST(date_trunc('week', seen) AS DATE) AS week, seen >= date_trunc('week', seen) + INTERVAL 84 HOUR AS late FROM r),
s AS (SELECT user_id, week, late, payment, sum(amount) AS spend FROM w GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id, week, late ORDER BY spend DESC NULLS LAST, payment) AS place FROM s),
h AS (SELECT user_id, week, max(payment) FILTER (WHERE NOT late) AS first_payment,
             max(payment) FILTER (WHERE late) AS second_payment FROM b WHERE place = 1 GROUP BY user_id, week)
SELECT *, first_payment != second_payment AS changed FROM h
