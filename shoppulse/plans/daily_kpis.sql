-- active devices, new devices, orders and order amount per day
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
o AS (
    SELECT id, user_id, province_id, order_status, create_time,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN string_split(create_time, ' ')[1] END AS create_date,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN split_part(string_split(create_time, ' ')[2], ':', 1) END AS create_hour,
           TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
    FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) = 1
),
d AS (SELECT log_date AS day, count(DISTINCT mid) AS dau FROM l GROUP BY 1),
n AS (SELECT first_date AS day, count(*) AS new_devices FROM (SELECT mid, min(log_date) AS first_date FROM l GROUP BY mid) GROUP BY 1),
s AS (SELECT create_date AS day, count(*) AS orders, coalesce(sum(amount), 0) AS order_amount
      FROM o WHERE create_date IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM d UNION SELECT day FROM n UNION SELECT day FROM s)
SELECT days.day, CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(new_devices, 0) AS BIGINT) AS new_devices,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(order_amount, 0) AS DECIMAL(28,2)) AS order_amount
FROM days LEFT JOIN d USING (day) LEFT JOIN n USING (day) LEFT JOIN s USING (day)
