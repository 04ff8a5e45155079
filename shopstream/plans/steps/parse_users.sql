-- The change log's account versions.
-- uses: row_images
SELECT image ->> 'id' AS id, image ->> 'login_name' AS login_name, image ->> 'user_level' AS user_level,
       image ->> 'birthday' AS birthday, image ->> 'gender' AS gender, seq, pos
FROM row_images
WHERE table_name = 'user_info' AND change_type IN ('INSERT', 'UPDATE') AND id <> ''
