-- typed launch records from collector lines whose type is exactly startup
SELECT seq, json_extract_string(value, '$.type') AS type, json_extract_string(value, '$.mid') AS mid,
       json_extract_string(value, '$.uid') AS uid, json_extract_string(value, '$.appid') AS appid,
       json_extract_string(value, '$.area') AS area, json_extract_string(value, '$.os') AS os,
       json_extract_string(value, '$.ch') AS ch, json_extract_string(value, '$.vs') AS vs,
       epoch_ms(received_at) AS ts
FROM raw_log
WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
  AND json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'startup'
