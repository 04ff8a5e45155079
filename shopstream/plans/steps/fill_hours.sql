-- Orders and revenue of all 24 hours of each day with an order.
-- uses: revenue_hourly
SELECT create_date, create_hour AS report_hour, coalesce(orders, 0) AS orders, coalesce(order_amount, 0) AS order_amount
FROM (SELECT DISTINCT create_date, printf('%02d', unnest(range(24))) AS create_hour FROM revenue_hourly)
LEFT JOIN revenue_hourly USING (create_date, create_hour)
