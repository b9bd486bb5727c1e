-- buyers and repeat buyers per day
WITH o AS (
    SELECT id, user_id, province_id, order_status, create_time,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN string_split(create_time, ' ')[1] END AS create_date,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN split_part(string_split(create_time, ' ')[2], ':', 1) END AS create_hour,
           TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
    FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) = 1
),
b AS (SELECT create_date, user_id, count(*) AS n FROM o WHERE create_date IS NOT NULL GROUP BY ALL)
SELECT create_date, count(user_id) AS buyers, count(*) FILTER (WHERE user_id IS NOT NULL AND n >= 2) AS repeat_buyers
FROM b GROUP BY create_date
