-- Hourly revenue with the day's running total.
-- uses: current_orders
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount,
       CAST(sum(sum(total_amount)) OVER (PARTITION BY create_date ORDER BY create_hour) AS DOUBLE) AS running_amount
FROM current_orders
GROUP BY create_date, create_hour
