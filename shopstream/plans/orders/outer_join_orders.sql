-- All orders paired with their lines, orphans included.
-- uses: current_orders, current_lines
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id, CAST(o.total_amount AS DOUBLE) AS total_amount,
       CAST(l.sku_price AS DOUBLE) AS sku_price,
       CAST(trunc((epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) / 1000) AS BIGINT) AS gap_ms,
       CASE WHEN l.id IS NULL THEN 'no_line'
            WHEN o.id IS NULL THEN 'no_order'
            WHEN abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000 THEN 'matched'
            ELSE 'too_far' END AS status
FROM current_orders AS o FULL JOIN current_lines AS l ON l.order_id = o.id
