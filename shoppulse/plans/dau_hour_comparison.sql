-- devices by first-launch hour, the day against the day before, all 24 hours
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
first_launch AS (
    SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hours.hour,
       CAST(count(*) FILTER (WHERE f.log_date = '${day}') AS BIGINT) AS today,
       CAST(count(*) FILTER (WHERE f.log_date = CAST(CAST('${day}' AS DATE) - 1 AS VARCHAR)) AS BIGINT) AS yesterday
FROM hours LEFT JOIN first_launch f ON f.log_hour = hours.hour
GROUP BY hours.hour
