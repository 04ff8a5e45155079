-- Current lines with their current order.
-- uses: current_orders, current_lines
SELECT l.order_id, l.sku_id, l.units, l.sku_price * l.units AS amount, o.user_id, o.province_id,
       o.create_date AS dt, epoch_ms(o.created) AS ordered_at
FROM current_lines AS l JOIN current_orders AS o ON o.id = l.order_id
