-- distinct coupon accounts per device (exact)
SELECT mid, CAST(count(DISTINCT uid) AS DOUBLE) AS accounts_est
FROM action_log WHERE evid = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL GROUP BY mid
