-- actions and devices per day, hour and action
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour, evid,
       count(*) AS actions, count(DISTINCT mid) AS devices
FROM action_log GROUP BY 1, 2, 3
