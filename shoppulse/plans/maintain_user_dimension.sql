-- the current version of every user
SELECT id, login_name, user_level, birthday, gender, seq FROM user_info
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
