-- share of a day's active devices per app version of the first launch
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
first_launch AS (
    SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
),
v AS (SELECT log_date, vs, count(*) AS devices FROM first_launch GROUP BY ALL),
t AS (SELECT log_date, sum(devices) AS total FROM v GROUP BY ALL)
SELECT v.log_date, v.vs, v.devices,
       CASE WHEN total > 0 THEN CAST((v.devices * 2000 + total) // (2 * total) AS DOUBLE) / 10 ELSE 0.0 END AS share
FROM v JOIN t USING (log_date)
