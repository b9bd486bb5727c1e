-- devices per number of launches on a day
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
)
SELECT log_date, launches, count(*) AS devices
FROM (SELECT log_date, mid, count(*) AS launches FROM l GROUP BY ALL) GROUP BY ALL
