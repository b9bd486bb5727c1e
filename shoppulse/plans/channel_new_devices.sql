-- new devices per first day, channel and platform of the very first launch
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
f AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1)
SELECT log_date AS first_date, os, ch, count(*) AS new_devices FROM f GROUP BY ALL
