-- accounts named in alerts
WITH a AS (
    SELECT mid, uid, itemid, evid, ts, seq,
           unnest(range(CAST(floor(ts / 5000) AS BIGINT) - 59, CAST(floor(ts / 5000) AS BIGINT) + 1)) AS w
    FROM action_log WHERE mid IS NOT NULL
),
win AS (
    SELECT mid, w * 5000 AS window_start,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
           coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS itemids,
           list(evid ORDER BY ts, seq) AS events
    FROM a GROUP BY mid, w
    HAVING count(DISTINCT uid) FILTER (WHERE evid = 'coupon') >= 3
       AND count(*) FILTER (WHERE evid = 'clickItem') = 0
),
alerts AS (
    SELECT mid || '_' || CAST((window_start + 300000) // 60000 AS VARCHAR) AS alert_id, mid, uids, itemids, events,
           window_start + 300000 AS ts
    FROM win
    QUALIFY row_number() OVER (PARTITION BY mid, (window_start + 300000) // 60000 ORDER BY window_start DESC) = 1
),
named AS (SELECT mid, ts, unnest(uids) AS uid FROM alerts)
SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM named GROUP BY uid
