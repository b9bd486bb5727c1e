-- users with two or more versions, first and latest level
WITH v AS (SELECT DISTINCT ON (id, seq) id, seq, user_level FROM user_info ORDER BY id, seq)
SELECT id, count(*) AS versions, first(user_level ORDER BY seq) AS first_level, first(user_level ORDER BY seq DESC) AS last_level
FROM v GROUP BY id HAVING count(*) >= 2
