-- collector lines that are JSON objects, stamped with the receive time and routed
WITH ok AS (
    SELECT seq, received_at, value FROM raw_log
    WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
)
SELECT seq,
       CASE WHEN json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'startup'
            THEN 'startup' ELSE 'event' END AS route,
       strftime(timezone('UTC', received_at), '%Y-%m-%d') AS log_date,
       '{' || array_to_string(list_transform(
           list_sort(list_filter(json_keys(value), lambda k: k <> 'ts') || ['ts']),
           lambda k: to_json(k) || ':' || CASE WHEN k = 'ts' THEN CAST(epoch_ms(received_at) AS VARCHAR)
                                          ELSE CAST(json_extract(value, '$."' || k || '"') AS VARCHAR) END), ',') || '}' AS log
FROM ok
