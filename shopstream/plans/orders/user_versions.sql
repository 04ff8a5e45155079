-- Every account version with the range of time in which it held.
WITH versions AS (
    SELECT *, make_timestamp(epoch_us(arrival_ts)) AS valid_from
    FROM user_info
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id, arrival_ts ORDER BY seq DESC) = 1
)
SELECT id, CAST(row_number() OVER history AS INTEGER) AS version, valid_from, lead(valid_from) OVER history AS valid_to,
       login_name, user_level, birthday, gender
FROM versions
WINDOW history AS (PARTITION BY id ORDER BY valid_from)
