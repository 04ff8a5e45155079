-- The sales that were complete before their buyer's first account version arrived, described by that version.
-- uses: matched_lines
WITH first_versions AS (
    SELECT * FROM user_info WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, seq) = 1
)
SELECT order_detail_id, user_id, dt, gender AS user_gender,
       CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday
            THEN CAST(trunc((CAST(dt AS DATE) - try_cast(birthday AS DATE)) / 365) AS INTEGER) ELSE 0 END AS user_age,
       user_level
FROM matched_lines JOIN first_versions ON id = user_id AND arrival_ts > completed
