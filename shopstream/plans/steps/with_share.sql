-- Each payment method's share of a day's orders.
-- uses: current_orders
SELECT *, floor(orders * 1000 / sum(orders) OVER (PARTITION BY create_date) + 0.5) / 10 AS share
FROM (
    SELECT create_date, coalesce(nullif(payment_way, ''), 'unknown') AS payment_way, count(*) AS orders
    FROM current_orders
    GROUP BY ALL
)
