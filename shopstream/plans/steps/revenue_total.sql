-- Each day's revenue.
-- uses: current_orders
SELECT CAST(create_date AS DATE) AS report_date, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM current_orders
GROUP BY ALL
