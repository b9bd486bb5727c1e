-- pairs of products in the same order, with share and lift
WITH held AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
sizes AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL)
SELECT p.sku_id, other_sku_id, orders_together, orders_together / x.n AS share,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n) AS lift
FROM pairs p JOIN sizes x ON p.sku_id = x.sku_id JOIN sizes y ON other_sku_id = y.sku_id
