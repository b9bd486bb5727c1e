-- rows per lateness bucket, lateness being the newest earlier event time minus the row's own
WITH x AS (
    SELECT 'launch_log' AS source, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM launch_log
    UNION ALL
    SELECT 'action_log', ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) FROM action_log
), l AS (
    SELECT source, CASE WHEN newest IS NULL OR newest - ts < 0 THEN 0 ELSE newest - ts END AS late FROM x
)
SELECT source,
       CASE WHEN late = 0 THEN '0' WHEN late <= 1000 THEN '1s' WHEN late <= 60000 THEN '1m'
            WHEN late <= 3600000 THEN '1h' WHEN late <= 86400000 THEN '1d' ELSE 'more' END AS bucket,
       count(*) AS rows
FROM l GROUP BY ALL
