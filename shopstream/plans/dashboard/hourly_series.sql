-- The dashboard's two sparse curves.
-- uses: active_devices, current_orders
SELECT report_date, 'dau' AS id, log_hour AS report_hour, count(*) AS value FROM active_devices GROUP BY ALL
UNION ALL
SELECT CAST(create_date AS DATE), 'order_amount', create_hour, sum(total_amount) FROM current_orders GROUP BY ALL
