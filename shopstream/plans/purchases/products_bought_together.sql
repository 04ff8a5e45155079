-- Pairs of products that share at least two orders.
-- uses: current_lines
WITH items AS (SELECT DISTINCT order_id, sku_id FROM current_lines WHERE sku_id <> ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets FROM items)
SELECT one.sku_id, other.sku_id AS other_sku_id, count(*) AS together, together / one.baskets AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM items) / other.baskets AS lift
FROM counted AS one JOIN counted AS other ON one.order_id = other.order_id AND one.sku_id <> other.sku_id
GROUP BY one.sku_id, other.sku_id, one.baskets, other.baskets
HAVING together >= 2
