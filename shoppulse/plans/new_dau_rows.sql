-- first launches of the new batch (seq above the middle of the seq range) for device-days not seen before
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
cut AS (SELECT (min(seq) + max(seq)) // 2 AS c FROM launch_log),
seen AS (SELECT DISTINCT log_date, mid FROM l, cut WHERE seq <= c),
batch AS (SELECT l.* FROM l, cut WHERE seq > c)
SELECT seq, type, mid, uid, appid, area, os, ch, vs, ts, log_date, log_hour
FROM batch b ANTI JOIN seen s USING (log_date, mid)
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
