-- devices of each first-seen cohort active again N days later
WITH l AS (
    SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM launch_log WHERE mid IS NOT NULL
),
a AS (SELECT DISTINCT mid, CAST(log_date AS DATE) AS d FROM l),
c AS (SELECT mid, min(d) AS cohort FROM a GROUP BY mid),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
back AS (SELECT cohort, CAST(a.d - c.cohort AS INTEGER) AS day_offset, count(*) AS active
         FROM a JOIN c USING (mid) GROUP BY ALL),
last AS (SELECT max(d) AS last_day FROM a),
grid AS (SELECT cohort, cohort_size, CAST(o AS INTEGER) AS day_offset
         FROM sizes, last, range(0, CAST(last_day - cohort AS BIGINT) + 1) t(o))
SELECT strftime(g.cohort, '%Y-%m-%d') AS cohort_date, g.day_offset, g.cohort_size,
       CAST(coalesce(b.active, 0) AS BIGINT) AS active,
       CAST((coalesce(b.active, 0) * 2000 + g.cohort_size) // (2 * g.cohort_size) AS DOUBLE) / 10 AS rate
FROM grid g LEFT JOIN back b USING (cohort, day_offset)
