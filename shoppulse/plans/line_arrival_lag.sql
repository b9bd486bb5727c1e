-- lines per minute of lag between line and order arrival
WITH o AS (SELECT id, min(arrival_ts) AS oa FROM order_info GROUP BY id),
l AS (SELECT id, order_id, arrival_ts AS la FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts) = 1)
SELECT CAST(floor((epoch_us(l.la) - epoch_us(o.oa)) / 60000000.0) AS BIGINT) AS lag_minutes, count(*) AS lines
FROM l JOIN o ON l.order_id = o.id GROUP BY 1
