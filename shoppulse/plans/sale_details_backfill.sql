-- order lines joined to their orders with no time bound, with the buyer's latest record
WITH o AS (
    SELECT id AS order_id, order_status, create_time, user_id,
           CASE WHEN len(string_split(create_time, ' ')) = 2 THEN string_split(create_time, ' ')[1] END AS dt,
           arrival_ts AS oa, seq
    FROM order_info
),
l AS (
    SELECT id AS order_detail_id, order_id, sku_id, sku_name,
           TRY_CAST(trim(order_price) AS DECIMAL(18,2)) AS sku_price, arrival_ts AS la, seq
    FROM order_detail
),
m AS (
    SELECT l.order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
           l.sku_price, l.sku_name, o.dt
    FROM l JOIN o ON l.order_id = o.order_id
    QUALIFY row_number() OVER (PARTITION BY l.order_detail_id ORDER BY l.seq DESC, l.la DESC, o.seq DESC, o.oa DESC) = 1
),
u AS (SELECT * FROM user_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
sd AS (
    SELECT m.order_detail_id, m.order_id, m.order_status, m.create_time, m.user_id, m.sku_id,
           u.gender AS user_gender,
           CASE WHEN u.id IS NULL THEN 0
                ELSE CAST(trunc(date_diff('day',
                        CASE WHEN regexp_full_match(u.birthday, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(u.birthday AS DATE) END,
                        CASE WHEN regexp_full_match(m.dt, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(m.dt AS DATE) END) / 365.0) AS INTEGER)
           END AS user_age,
           u.user_level, m.sku_price, m.sku_name, m.dt, u.id IS NOT NULL AS user_found
    FROM m LEFT JOIN u ON m.user_id = u.id
)
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, user_age, user_level, sku_price, sku_name, dt FROM sd
