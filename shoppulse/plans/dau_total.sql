-- distinct devices launching on the day
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
)
SELECT '${day}' AS day, count(DISTINCT mid) AS dau FROM l WHERE log_date = '${day}'
