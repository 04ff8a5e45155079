-- The sale table, with each buyer's latest version.
-- uses: matched_lines, user_table_job
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, gender AS user_gender,
       CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday
            THEN CAST(trunc((CAST(dt AS DATE) - try_cast(birthday AS DATE)) / 365) AS INTEGER) ELSE 0 END AS user_age,
       user_level, CAST(sku_price AS DOUBLE) AS sku_price, sku_name, dt
FROM matched_lines LEFT JOIN user_table_job ON id = user_id
