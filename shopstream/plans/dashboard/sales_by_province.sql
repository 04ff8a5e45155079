-- Orders and revenue of every province and day, with unknown provinces pooled.
-- uses: current_orders
WITH counted AS (
    SELECT create_date, province_info.province_id, province_name, id, total_amount
    FROM current_orders LEFT JOIN province_info USING (province_id)
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT create_date) FROM current_orders)), province_id, province_name, NULL, 0
    FROM province_info
)
SELECT create_date, province_id, province_name, count(id) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM counted
GROUP BY ALL
