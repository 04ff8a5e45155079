-- The latest version of every account.
SELECT id, login_name, user_level, birthday, gender, seq
FROM user_info
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
