-- Orders whose total differs from the sum of their lines.
-- uses: current_orders, current_lines
WITH summed AS (
    SELECT o.id AS order_id, o.create_date, o.total_amount AS total, count(l.id) AS lines, count(l.units) AS countable,
           coalesce(sum(l.sku_price * l.units), 0) AS line_sum
    FROM current_orders AS o LEFT JOIN current_lines AS l ON l.order_id = o.id
    GROUP BY ALL
)
SELECT order_id, create_date, CAST(total AS DOUBLE) AS total_amount, lines, CAST(line_sum AS DOUBLE) AS line_amount,
       CAST(total - line_sum AS DOUBLE) AS difference,
       CASE WHEN lines = 0 THEN 'no_lines' WHEN countable < lines THEN 'bad_units'
            WHEN total < line_sum THEN 'under' WHEN total > line_sum THEN 'over' END AS finding
FROM summed
WHERE finding IS NOT NULL
