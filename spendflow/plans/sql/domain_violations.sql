-- Out-of-domain and missing values per column.
WITH listed AS (SELECT dimension, member FROM slot_layouts WHERE layout = 'full20'),
checks AS (
    SELECT 'city' AS "column", city AS value FROM txn_records
    WHERE city IS NULL OR city NOT IN (SELECT member FROM listed WHERE dimension = 'city')
    UNION ALL
    SELECT 'gender', gender FROM txn_records
    WHERE gender IS NULL OR gender NOT IN (SELECT member FROM listed WHERE dimension = 'gender')
    UNION ALL
    SELECT 'payment', payment FROM txn_records
    WHERE payment IS NULL OR payment NOT IN (SELECT member FROM listed WHERE dimension = 'payment')
    UNION ALL
    SELECT 'goods_type', goods_type FROM txn_records
    WHERE goods_type IS NULL OR goods_type NOT IN (SELECT member FROM listed WHERE dimension = 'goods_type')
    UNION ALL
    SELECT 'age_group', age_group FROM txn_records
    WHERE age_group IS NULL OR age_group NOT IN ('18-25', '26-35', '36-45', '46-55', '55+')
    UNION ALL
    SELECT 'device', device FROM txn_records
    WHERE device IS NULL OR device NOT IN ('iOS', 'Android', 'PC', 'H5')
    UNION ALL
    SELECT 'action', action FROM txn_records
    WHERE action IS NULL OR action NOT IN ('view', 'click', 'add_cart', 'purchase', 'pay')
    UNION ALL
    SELECT 'user_id', user_id FROM txn_records
    WHERE user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9a-f]{8}')
    UNION ALL
    SELECT 'amount', NULL FROM txn_records WHERE amount IS NULL
    UNION ALL
    SELECT 'ts', NULL FROM txn_records WHERE ts IS NULL
)
SELECT "column", value, count(*) AS rows FROM checks GROUP BY ALL
