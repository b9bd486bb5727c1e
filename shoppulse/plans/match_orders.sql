-- orders and lines matched by order id, with partners missing on either side
WITH o AS (SELECT DISTINCT id FROM order_info), l AS (SELECT DISTINCT id, order_id FROM order_detail)
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NULL THEN 'line_only' WHEN l.id IS NULL THEN 'order_only' ELSE 'matched' END AS status
FROM o FULL OUTER JOIN l ON o.id = l.order_id
