-- the dashboard's three totals for the day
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
)
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(DISTINCT mid) FROM l WHERE log_date = '${day}') AS DECIMAL(28,2)) AS value
UNION ALL
SELECT 'new_add', '新增设备数',
       CAST((SELECT count(*) FROM (SELECT mid FROM l GROUP BY mid HAVING min(log_date) = '${day}')) AS DECIMAL(28,2))
UNION ALL
SELECT 'order_amount', '新增交易额',
       CAST(coalesce((SELECT sum(amount) FROM o WHERE create_date = '${day}'), 0) AS DECIMAL(28,2))
