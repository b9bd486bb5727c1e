-- daily active devices by the segment of their first launch
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
first_launch AS (
    SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
)
SELECT log_date, area, os, ch, vs, count(*) AS devices FROM first_launch GROUP BY ALL
