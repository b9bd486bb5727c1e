-- orders and amount per creation day and hour, each order counted in its newest version
WITH newest AS (
    SELECT id, create_time, total_amount FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) = 1
), o AS (
    SELECT CASE WHEN len(string_split(create_time, ' ')) = 2 THEN string_split(create_time, ' ')[1] END AS create_date,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN split_part(string_split(create_time, ' ')[2], ':', 1) END AS create_hour,
           TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
    FROM newest
)
SELECT create_date, create_hour, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS order_amount
FROM o WHERE create_date IS NOT NULL GROUP BY ALL
