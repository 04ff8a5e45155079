-- Each line's winning pair with an order that arrived within 600 seconds, and the pair's later arrival.
-- uses: order_messages, line_messages
SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id, l.sku_price,
       l.sku_name, o.create_date AS dt, greatest(o.arrival_ts, l.arrival_ts) AS completed
FROM order_messages AS o
JOIN line_messages AS l ON l.order_id = o.id AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, o.seq DESC) = 1
