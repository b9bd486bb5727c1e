-- order amount by creation hour, the day against the day before, all 24 hours
WITH o AS (
    SELECT id, user_id, province_id, order_status, create_time,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN string_split(create_time, ' ')[1] END AS create_date,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN split_part(string_split(create_time, ' ')[2], ':', 1) END AS create_hour,
           TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
    FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) = 1
),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hours.hour,
       CAST(coalesce(sum(amount) FILTER (WHERE create_date = '${day}'), 0) AS DECIMAL(28,2)) AS today,
       CAST(coalesce(sum(amount) FILTER (WHERE create_date = CAST(CAST('${day}' AS DATE) - 1 AS VARCHAR)), 0) AS DECIMAL(28,2)) AS yesterday
FROM hours LEFT JOIN o ON o.create_hour = hours.hour
GROUP BY hours.hour
