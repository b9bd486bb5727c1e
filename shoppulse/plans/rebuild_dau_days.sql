-- first launches of the listed days, from all launches
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
first_launch AS (
    SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
)
SELECT seq, type, mid, uid, appid, area, os, ch, vs, ts, log_date, log_hour
FROM first_launch WHERE log_date IN (${days})
