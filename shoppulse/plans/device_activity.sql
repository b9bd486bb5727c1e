-- per device and 5-minute window on the 5-second grid: coupon accounts and items, clicks, actions
WITH a AS (
    SELECT mid, uid, itemid, evid, ts, seq,
           unnest(range(CAST(floor(ts / 5000) AS BIGINT) - 59, CAST(floor(ts / 5000) AS BIGINT) + 1)) AS w
    FROM action_log WHERE mid IS NOT NULL
)
SELECT mid, w * 5000 AS window_start, w * 5000 + 300000 AS window_end,
       count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
       count(DISTINCT itemid) FILTER (WHERE evid = 'coupon') AS coupon_items,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks,
       count(*) AS actions
FROM a GROUP BY mid, w
