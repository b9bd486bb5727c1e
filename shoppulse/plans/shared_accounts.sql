-- accounts acting on three or more devices
SELECT uid, count(DISTINCT mid) AS devices, count(*) FILTER (WHERE evid = 'coupon') AS coupons,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM action_log WHERE uid IS NOT NULL AND mid IS NOT NULL
GROUP BY uid HAVING count(DISTINCT mid) >= 3
