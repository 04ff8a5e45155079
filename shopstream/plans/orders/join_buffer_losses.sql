-- Current lines that arrived further from their current order than each buffer allows.
-- uses: current_orders, current_lines
WITH gaps AS (
    SELECT create_date, sku_price * units AS amount, abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) AS gap_us,
           unnest([60, 300, 600, 1800, 3600]) AS buffer_s
    FROM current_orders AS o JOIN current_lines AS l ON l.order_id = o.id
)
SELECT create_date, buffer_s, count(*) AS lines, count(*) FILTER (gap_us > buffer_s * 1e6) AS lost_lines,
       CAST(coalesce(sum(amount) FILTER (gap_us > buffer_s * 1e6), 0) AS DOUBLE) AS lost_amount
FROM gaps
GROUP BY create_date, buffer_s
