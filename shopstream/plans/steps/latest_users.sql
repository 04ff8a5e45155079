-- The last version of every account in the change log.
-- uses: parse_users
SELECT * FROM parse_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
