-- per age band: distinct ages (of the hundred commonest) times 100 over all hits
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
     AND l.la BETWEEN o.oa - INTERVAL 300 SECOND AND o.oa + INTERVAL 300 SECOND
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
),
hits AS (
    SELECT * FROM sd
    WHERE dt = '${day}'
      AND len(regexp_extract_all(lower('${keyword}'), '\p{Han}|(?:[^\p{Han}\P{L}]|\p{N})+')) > 0
      AND list_has_all(regexp_extract_all(lower(sku_name), '\p{Han}|(?:[^\p{Han}\P{L}]|\p{N})+'), regexp_extract_all(lower('${keyword}'), '\p{Han}|(?:[^\p{Han}\P{L}]|\p{N})+'))
),
ages AS (SELECT user_age FROM hits WHERE user_age IS NOT NULL GROUP BY user_age ORDER BY count(*) DESC, user_age LIMIT 100),
total AS (SELECT count(*) AS n FROM hits),
bands AS (SELECT * FROM (VALUES (0, '20岁以下', NULL, 20), (1, '20-30岁', 20, 30), (2, '30岁以上', 30, NULL)) b(pos, band, lo, hi)),
per_band AS (SELECT pos, band, count(ages.user_age) AS k FROM bands LEFT JOIN ages
               ON (lo IS NULL OR user_age >= lo) AND (hi IS NULL OR user_age < hi) GROUP BY pos, band)
SELECT band, CASE WHEN n > 0 THEN CAST((k * 2000 + n) // (2 * n) AS DOUBLE) / 10 ELSE 0.0 END AS rate
FROM per_band, total
