-- devices per first-seen day
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
)
SELECT first_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS first_date FROM l GROUP BY mid) GROUP BY first_date
