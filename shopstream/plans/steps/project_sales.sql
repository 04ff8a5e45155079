-- Current lines with their current order, however far apart they arrived.
-- uses: current_orders, current_lines
SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       CAST(l.sku_price AS DOUBLE) AS sku_price, l.sku_name, o.create_date AS dt
FROM current_orders AS o JOIN current_lines AS l ON l.order_id = o.id
