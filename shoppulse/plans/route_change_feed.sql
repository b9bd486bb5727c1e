-- one record per changed row of the routed tables of the shop schema
WITH e AS (
    SELECT seq, table_name, event_type, unnest(rows) AS pairs, generate_subscripts(rows, 1) AS pos
    FROM change_entry
    WHERE entry_type = 'ROWDATA' AND db = 'shop'
      AND (table_name, event_type) IN (('order_info', 'INSERT'), ('order_detail', 'INSERT'),
                                       ('user_info', 'INSERT'), ('user_info', 'UPDATE'))
), named AS (
    SELECT *, list_filter(pairs, lambda p: p.name IS NOT NULL) AS np FROM e
)
SELECT seq, CAST(pos - 1 AS INTEGER) AS row_pos, table_name AS topic, event_type,
       map_from_entries(list_filter(np, lambda p, i: NOT list_contains(list_transform(np[i + 1:], lambda q: q.name), p.name))) AS fields
FROM named
