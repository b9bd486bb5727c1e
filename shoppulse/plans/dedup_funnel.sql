-- launch rows, rows with a device and distinct devices per day
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, count(*) AS launches, count(mid) AS with_device,
       count(DISTINCT mid) AS first_launches
FROM launch_log GROUP BY 1
