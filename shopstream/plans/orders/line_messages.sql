-- Accepted line messages with their price and, where valid, their units.
SELECT *, try_cast(order_price AS DECIMAL(26, 2)) AS sku_price,
       CASE WHEN regexp_full_match(sku_num, '[0-9]{1,6}') THEN nullif(CAST(sku_num AS INTEGER), 0) END AS units
FROM order_detail
WHERE id <> '' AND order_id <> '' AND regexp_full_match(order_price, '-?[0-9]{1,14}(\.[0-9]{1,2})?')
