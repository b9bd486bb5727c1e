-- rows and distinct contents per input
SELECT 'launch_log' AS source, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM launch_log)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM launch_log)) AS repeats
FROM launch_log
UNION ALL
SELECT 'action_log', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM action_log)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM action_log)) FROM action_log
UNION ALL
SELECT 'raw_log', count(*), (SELECT count(*) FROM (SELECT DISTINCT value FROM raw_log)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT value FROM raw_log)) FROM raw_log
UNION ALL
SELECT 'order_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (arrival_ts) FROM order_info)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (arrival_ts) FROM order_info)) FROM order_info
UNION ALL
SELECT 'order_detail', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (arrival_ts) FROM order_detail)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (arrival_ts) FROM order_detail)) FROM order_detail
UNION ALL
SELECT 'user_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info)) FROM user_info
UNION ALL
SELECT 'change_entry', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM change_entry)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM change_entry)) FROM change_entry
