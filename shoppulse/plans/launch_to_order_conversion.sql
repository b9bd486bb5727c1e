-- logged-in launching accounts that also ordered that day
WITH o AS (
    SELECT id, user_id, province_id, order_status, create_time,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN string_split(create_time, ' ')[1] END AS create_date,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN split_part(string_split(create_time, ' ')[2], ':', 1) END AS create_hour,
           TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
    FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) = 1
),
la AS (SELECT DISTINCT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, uid FROM launch_log WHERE uid IS NOT NULL),
oa AS (SELECT DISTINCT create_date AS day, user_id AS uid FROM o WHERE user_id IS NOT NULL AND create_date IS NOT NULL),
c AS (SELECT la.day, count(*) AS launch_accounts, count(oa.uid) AS ordering_accounts
      FROM la LEFT JOIN oa ON la.day = oa.day AND la.uid = oa.uid GROUP BY la.day)
SELECT day, launch_accounts, ordering_accounts,
       CASE WHEN launch_accounts > 0
            THEN CAST((ordering_accounts * 2000 + launch_accounts) // (2 * launch_accounts) AS DOUBLE) / 10
            ELSE 0.0 END AS rate
FROM c
