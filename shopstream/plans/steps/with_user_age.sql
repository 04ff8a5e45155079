-- Every account's whole 365-day years on one day.
-- uses: user_table_job
SELECT id, birthday,
       CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday
            THEN CAST(trunc((DATE '2024-01-15' - try_cast(birthday AS DATE)) / 365) AS INTEGER) END AS user_age
FROM user_table_job
