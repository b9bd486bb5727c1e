-- coupon takes per day and item
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, itemid, count(*) AS coupons,
       count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
FROM action_log WHERE evid = 'coupon' GROUP BY 1, 2
