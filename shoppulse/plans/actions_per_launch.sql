WITH launches AS (
  SELECT mid, ts, uid, ch, vs
  FROM launch_log WHERE mid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY seq) = 1
), follows AS (
  SELECT a.mid, l.ts AS launch_ts, a.evid, a.uid, a.ts
  FROM action_log a ASOF LEFT JOIN launches l ON a.mid = l.mid AND a.ts >= l.ts
  WHERE a.mid IS NOT NULL
), sums AS (
  SELECT mid, launch_ts, count(*) AS actions, count(*) FILTER (evid = 'coupon') AS coupons,
         count(*) FILTER (evid = 'addCart') AS carts, count(*) FILTER (evid = 'clickItem') AS clicks,
         count(DISTINCT uid) AS accounts, max(ts) AS last_action_ts
  FROM follows GROUP BY mid, launch_ts
)
SELECT coalesce(l.mid, s.mid) AS mid, l.ts AS launch_ts, l.uid, l.ch, l.vs,
       coalesce(s.actions, 0) AS actions, coalesce(s.coupons, 0) AS coupons, coalesce(s.carts, 0) AS carts,
       coalesce(s.clicks, 0) AS clicks, coalesce(s.accounts, 0) AS accounts, s.last_action_ts
FROM launches l FULL JOIN sums s ON l.mid = s.mid AND l.ts = s.launch_ts
