-- accounts, buyers, orders and revenue by the channel of each account's first launch
WITH accounts AS (
    SELECT uid, ch FROM launch_log WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts, seq) = 1
), newest AS (
    SELECT user_id, TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) = 1
), bought AS (SELECT user_id, count(*) AS orders, sum(amount) AS amount FROM newest GROUP BY user_id)
SELECT ch, count(*) AS accounts, count(orders) AS buyers, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS order_amount
FROM accounts LEFT JOIN bought ON uid = user_id GROUP BY ch
