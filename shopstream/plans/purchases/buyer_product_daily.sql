-- What each buyer ordered of each product per day.
-- uses: ordered_lines, user_table_job
SELECT dt, user_id, sku_id, gender AS user_gender, user_level, spu_id, tm_id, category1_name, category2_name,
       category3_name, CAST(sum(units) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(amount) AS DOUBLE) AS order_amount
FROM ordered_lines LEFT JOIN sku_info USING (sku_id) LEFT JOIN user_table_job ON id = user_id
WHERE sku_id <> '' AND user_id <> '' AND units IS NOT NULL
GROUP BY ALL
